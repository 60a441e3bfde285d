-- uses: campaign_scores
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) AS window_start,
           window_start + INTERVAL 30 SECONDS AS window_end,
           arrived_at > window_end + INTERVAL 30 SECONDS AS is_late
    FROM campaign_scores
)
SELECT campaign_id, window_start, window_end,
       count(*) FILTER (NOT is_late) AS posts,
       count(*) FILTER (is_late) AS late_posts,
       round(avg(cents) FILTER (NOT is_late))::BIGINT / 100 AS reputation
FROM placed
GROUP BY ALL
