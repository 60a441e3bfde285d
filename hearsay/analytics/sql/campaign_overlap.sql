-- uses: campaign_posts, memberships
WITH authors AS (
    SELECT DISTINCT campaign_id, author_id FROM campaign_posts WHERE author_id IS NOT NULL
), shared AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, post_id, NULL AS author_id
    FROM memberships AS a JOIN memberships AS b USING (post_id)
    UNION ALL
    SELECT a.campaign_id, b.campaign_id, NULL, author_id FROM authors AS a JOIN authors AS b USING (author_id)
), pairs AS (
    SELECT campaign_a, campaign_b, count(post_id) AS shared_posts, count(author_id) AS shared_authors
    FROM shared
    WHERE campaign_a < campaign_b
    GROUP BY ALL
)
SELECT *,
       shared_authors / greatest(
           (SELECT count(DISTINCT author_id) FROM authors WHERE campaign_id IN (campaign_a, campaign_b)), 1
       ) AS author_overlap
FROM pairs
