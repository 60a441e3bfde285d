-- uses: distinct_posts, scored_posts
WITH passed_on AS (
    SELECT repost_of_id AS post_id, author_id, followers, ts
    FROM distinct_posts
    WHERE repost_of_id <> distinct_posts.post_id
), reach AS (
    SELECT post_id, author_id, max(coalesce(followers, 0)) AS followers
    FROM passed_on
    WHERE author_id IS NOT NULL
    GROUP BY post_id, author_id
), totals AS (
    SELECT post_id, count(*) AS reposts, count(DISTINCT author_id) AS reposters,
           list_sort(list(ts))[(count(*) + 1) // 2] AS half_at, max(ts) AS last_at
    FROM passed_on
    GROUP BY post_id
)
SELECT post_id, score, reposts, reposters, coalesce(reached, 0)::BIGINT AS audience, half_at, last_at
FROM totals
JOIN scored_posts USING (post_id)
LEFT JOIN (SELECT post_id, sum(followers) AS reached FROM reach GROUP BY post_id) USING (post_id)
WHERE score <> 0
