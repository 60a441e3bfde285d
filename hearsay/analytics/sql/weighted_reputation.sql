-- uses: campaign_scores
WITH authors AS (
    SELECT campaign_id, author_id, count(*) AS n, round(avg(cents))::BIGINT AS vote
    FROM campaign_scores
    WHERE author_id IS NOT NULL
    GROUP BY ALL
), votes AS (
    SELECT campaign_id, max(n) AS busiest, round(avg(vote))::BIGINT / 100 AS per_author FROM authors GROUP BY ALL
)
SELECT campaign_id, count(*) AS posts, count(DISTINCT author_id) AS authors,
       round(avg(cents))::BIGINT / 100 AS plain,
       round(avg(cents) FILTER (repost_of_id IS NULL))::BIGINT / 100 AS originals_only,
       per_author,
       round(sum(cents::HUGEINT * followers) FILTER (followers > 0) / sum(followers) FILTER (followers > 0))::BIGINT
           / 100 AS by_followers,
       coalesce(busiest, 0) / count(*) AS top_author_share
FROM campaign_scores LEFT JOIN votes USING (campaign_id)
GROUP BY campaign_id, per_author, busiest
