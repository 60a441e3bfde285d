-- uses: distinct_posts, scored_posts
WITH RECURSIVE links AS (
    SELECT post_id, reply_to_id AS parent_id
    FROM distinct_posts
    WHERE reply_to_id < post_id AND reply_to_id IN (SELECT post_id FROM distinct_posts)
), members AS (
    SELECT post_id AS root_id, post_id, 0 AS steps FROM distinct_posts ANTI JOIN links USING (post_id)
    UNION ALL
    SELECT root_id, links.post_id, steps + 1 FROM members JOIN links ON parent_id = members.post_id
)
SELECT root_id, count(*) AS posts, count(DISTINCT distinct_posts.author_id) AS authors, max(steps) AS depth,
       max(score) FILTER (steps = 0) AS root_score,
       round(avg(cents) FILTER (steps > 0))::BIGINT / 100 AS reply_reputation
FROM members JOIN distinct_posts USING (post_id) LEFT JOIN scored_posts USING (post_id)
GROUP BY root_id
HAVING count(*) > 1
