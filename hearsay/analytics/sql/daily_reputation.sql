-- uses: all_scores
WITH active AS (
    SELECT campaign_id, day, count(*) AS n, sum(cents) AS total FROM all_scores GROUP BY ALL
), calendar AS (
    SELECT campaign_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active
    GROUP BY campaign_id
)
SELECT campaign_id, day, coalesce(n, 0) AS posts,
       round(total / n)::BIGINT / 100 AS reputation,
       coalesce(sum(n) OVER trailing_week, 0)::BIGINT AS week_posts,
       round(sum(total) OVER trailing_week / sum(n) OVER trailing_week)::BIGINT / 100 AS week_reputation,
       (round(total / n) - lag(round(total / n)) OVER in_order)::BIGINT / 100 AS change
FROM calendar LEFT JOIN active USING (campaign_id, day)
WINDOW in_order AS (PARTITION BY campaign_id ORDER BY day),
       trailing_week AS (PARTITION BY campaign_id ORDER BY day ROWS 6 PRECEDING)
