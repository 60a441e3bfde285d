-- uses: labelled_posts, kept_tokens
WITH totals AS (
    SELECT lang, count(*) FILTER (label = 'positive') AS p, count(*) FILTER (label = 'negative') AS n
    FROM labelled_posts
    GROUP BY lang
), words AS (
    SELECT lang, word,
           count(DISTINCT post_id) FILTER (label = 'positive') AS positive_posts,
           count(DISTINCT post_id) FILTER (label = 'negative') AS negative_posts,
           CASE WHEN is_positive AND is_negative THEN 'both' WHEN is_positive THEN 'positive'
                WHEN is_negative THEN 'negative' ELSE 'none' END AS listed_as
    FROM kept_tokens JOIN labelled_posts USING (post_id, lang)
    WHERE word <> ''
    GROUP BY ALL
), weighed AS (
    SELECT *, (positive_posts + 1) * (n + 2) AS pro, (negative_posts + 1) * (p + 2) AS contra
    FROM words JOIN totals USING (lang)
)
SELECT lang, word, positive_posts, negative_posts, pro / contra AS ratio,
       CASE WHEN pro >= 3 * contra THEN 'positive' WHEN 3 * pro <= contra THEN 'negative' ELSE 'neutral' END AS learned,
       listed_as
FROM weighed
WHERE positive_posts + negative_posts >= 3
