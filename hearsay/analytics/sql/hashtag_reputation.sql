-- uses: campaign_scores
WITH tags AS (
    SELECT campaign_id, author_id, ts, cents,
           unnest(list_distinct(
               regexp_extract_all(cleaned, '#([^\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]+)', 1)
           )) AS hashtag
    FROM campaign_scores
)
SELECT campaign_id, hashtag, count(*) AS posts, count(DISTINCT author_id) AS authors, min(ts) AS first_ts,
       round(avg(cents))::BIGINT / 100 AS reputation
FROM tags
GROUP BY ALL
