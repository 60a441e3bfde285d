-- uses: campaign_posts
WITH windows AS (
    SELECT campaign_id, time_bucket(INTERVAL 30 SECONDS, arrived_at) AS window_start, count(*) AS posts,
           list(lowered ORDER BY arrived_at, post_id) AS texts
    FROM campaign_posts
    GROUP BY ALL
), newest AS (
    SELECT *, strftime(timezone('UTC', window_start) + INTERVAL 30 SECONDS, '-%Y-%m-%d-%H:%M:%S/////') AS ending
    FROM windows
    QUALIFY window_start = max(window_start) OVER (PARTITION BY campaign_id)
)
SELECT campaign_id, window_start, posts, array_to_string([shown || ending FOR shown IN texts[:5]], '') AS preview
FROM newest
