-- uses: campaign_scores
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY campaign_id ORDER BY ts) + INTERVAL 5 MINUTES AS opens_burst
    FROM campaign_scores
    WHERE score < 0
), numbered AS (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY campaign_id ORDER BY ts) AS burst FROM marked
)
SELECT campaign_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS posts,
       count(DISTINCT author_id) AS authors, min(score) AS worst_score
FROM numbered
GROUP BY campaign_id, burst
HAVING count(*) >= 5
