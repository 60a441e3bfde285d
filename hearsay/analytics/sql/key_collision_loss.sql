-- uses: checked_writes
WITH marked AS (
    SELECT campaign_id, cents,
           write_id = max(write_id) OVER (PARTITION BY row_key) AS is_kept,
           write_id = max(write_id) OVER (
               PARTITION BY row_key, positive_words, negative_words, neutral_words, score
           ) AS stands_for_post
    FROM checked_writes
    WHERE is_valid
)
SELECT campaign_id, count(*) AS writes,
       count(*) FILTER (stands_for_post) AS posts,
       count(*) FILTER (is_kept) AS row_keys,
       count(*) FILTER (stands_for_post AND NOT is_kept) AS lost,
       round(avg(cents) FILTER (stands_for_post))::BIGINT / 100 AS reputation_all,
       round(avg(cents) FILTER (is_kept))::BIGINT / 100 AS reputation_kept
FROM marked
GROUP BY campaign_id
