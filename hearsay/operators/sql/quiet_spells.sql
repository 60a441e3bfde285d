-- uses: window_counts, distinct_posts
WITH spells AS (
    SELECT campaign_id,
           lag(window_end) OVER (PARTITION BY campaign_id ORDER BY window_start) AS quiet_from,
           window_start AS quiet_until,
           (epoch_us(quiet_until) - epoch_us(quiet_from)) // 30000000 AS empty_windows
    FROM window_counts
    QUALIFY empty_windows >= 10
)
SELECT spells.*, count(post_id) AS feed_posts
FROM spells LEFT JOIN distinct_posts ON arrived_at >= quiet_from AND arrived_at < quiet_until
GROUP BY ALL
