-- uses: campaign_posts
SELECT campaign_id, window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       row_number() OVER (PARTITION BY campaign_id, window_start ORDER BY ts, post_id)::INT AS rank,
       post_id, lowered AS text
FROM (SELECT *, time_bucket(INTERVAL 30 SECONDS, ts) AS window_start FROM campaign_posts)
QUALIFY rank <= 5
