-- uses: labelled_posts
SELECT lang, label, ['negative', 'neutral', 'positive'][sign(cents) + 2] AS predicted, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY lang, label) AS share
FROM labelled_posts
GROUP BY lang, label, predicted
