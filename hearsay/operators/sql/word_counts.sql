-- uses: readable_cells
WITH words AS (
    SELECT row_key, 'positive' AS polarity, unnest(positive_words) AS word FROM readable_cells
    UNION ALL
    SELECT row_key, 'negative', unnest(negative_words) FROM readable_cells
)
SELECT polarity, word, count(*) AS n, count(DISTINCT row_key) AS posts,
       row_number() OVER (PARTITION BY polarity ORDER BY count(*) DESC, word) AS place
FROM words
WHERE word <> ''
GROUP BY polarity, word
