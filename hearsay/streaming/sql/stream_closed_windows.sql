-- With all posts in one batch, none is late, and a window is closed if a followed post is 30 seconds past its end.
-- uses: campaign_posts
SELECT campaign_id, time_bucket(INTERVAL 30 SECONDS, ts) AS window_start,
       window_start + INTERVAL 30 SECONDS AS window_end, count(*) AS posts, 0::BIGINT AS late_posts,
       window_end + INTERVAL 30 SECONDS <= (SELECT max(ts) FROM campaign_posts) AS is_closed
FROM campaign_posts
GROUP BY campaign_id, window_start
