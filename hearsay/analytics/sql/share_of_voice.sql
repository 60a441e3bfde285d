-- uses: campaign_scores
WITH conversation AS (
    SELECT lang, day, count(DISTINCT post_id) AS all_posts FROM campaign_scores GROUP BY ALL
)
SELECT lang, day, campaign_id, count(*) AS posts, count(*) / all_posts AS share,
       sum(sign(cents)) / count(*) AS net_sentiment,
       rank() OVER (PARTITION BY lang, day ORDER BY count(*) DESC)::INT AS place
FROM campaign_scores JOIN conversation USING (lang, day)
GROUP BY lang, day, campaign_id, all_posts
