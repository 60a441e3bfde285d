-- uses: history
WITH words AS (
    SELECT campaign_id, day, 'positive' AS polarity, unnest(positive_words) AS word FROM history
    UNION ALL
    SELECT campaign_id, day, 'negative', unnest(negative_words) FROM history
    UNION ALL
    SELECT campaign_id, day, 'neutral', unnest(neutral_words) FROM history
), counts AS (
    SELECT *, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL
), compared AS (
    SELECT counts.*, coalesce(earlier.n, 0) AS n_before
    FROM counts
    LEFT JOIN (SELECT * REPLACE (day + 1 AS day) FROM counts) AS earlier USING (campaign_id, day, polarity, word)
    ANTI JOIN (SELECT campaign_id, min(day) AS day FROM history GROUP BY campaign_id) USING (campaign_id, day)
)
SELECT campaign_id, day, polarity,
       row_number() OVER (
           PARTITION BY campaign_id, day, polarity ORDER BY n - n_before DESC, n_before, word
       )::INT AS place,
       word, n, n_before
FROM compared
WHERE n > n_before
QUALIFY place <= 5
