-- uses: campaign_scores
WITH hourly AS (
    SELECT campaign_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, cents, negative_words FROM campaign_scores
), hours AS (
    SELECT campaign_id, hour_start, count(*) AS posts, round(avg(cents))::BIGINT AS mean FROM hourly GROUP BY ALL
), compared AS (
    SELECT hours.*, count(*) AS baseline_posts, round(avg(cents))::BIGINT AS baseline_mean
    FROM hours JOIN campaign_scores USING (campaign_id)
    WHERE ts >= hour_start - INTERVAL 24 HOURS AND ts < hour_start
    GROUP BY ALL
), words AS (
    SELECT campaign_id, hour_start, word, count(*) AS n
    FROM (SELECT *, unnest(negative_words) AS word FROM hourly)
    WHERE word <> ''
    GROUP BY ALL
)
SELECT campaign_id, hour_start, posts, mean / 100 AS reputation, baseline_posts, baseline_mean / 100 AS baseline,
       first(word ORDER BY n DESC, word) AS top_negative_word
FROM compared LEFT JOIN words USING (campaign_id, hour_start)
WHERE posts >= 5 AND baseline_posts >= 5 AND baseline_mean - mean >= 1000
GROUP BY ALL
