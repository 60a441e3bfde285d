-- uses: campaign_posts
SELECT campaign_id, window_start, window_start + INTERVAL 30 SECONDS AS window_end,
       count(*) AS posts,
       count(*) FILTER (ts < window_start) AS carried_over,
       max(epoch_us(arrived_at) - epoch_us(ts)) AS max_delay_us
FROM (SELECT *, time_bucket(INTERVAL 30 SECONDS, arrived_at) AS window_start FROM campaign_posts)
GROUP BY campaign_id, window_start
