-- uses: campaign_scores
SELECT campaign_id, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(earlier) AS window_start,
       count(*) AS posts,
       count(*) FILTER (score > 0) AS positive_posts,
       count(*) FILTER (score < 0) AS negative_posts,
       round(avg(cents))::BIGINT / 100 AS reputation
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM campaign_scores)
GROUP BY ALL
