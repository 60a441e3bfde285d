-- uses: distinct_posts, scored_posts
WITH RECURSIVE answered AS (
    SELECT DISTINCT reply.author_id AS a, parent.author_id AS b
    FROM distinct_posts AS reply JOIN distinct_posts AS parent ON reply.reply_to_id = parent.post_id
    WHERE reply.author_id <> parent.author_id
), links AS (
    SELECT a, b FROM answered SEMI JOIN (SELECT b AS a, a AS b FROM answered) USING (a, b)
), reached AS (
    SELECT a AS origin, a AS author_id FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = author_id WHERE b > origin
), circles AS (
    SELECT author_id, min(origin) AS circle_id FROM reached GROUP BY author_id
), totals AS (
    SELECT circle_id, count(DISTINCT author_id) AS members, count(cents) AS circle_posts,
           round(avg(cents))::BIGINT / 100 AS circle_reputation
    FROM circles LEFT JOIN scored_posts USING (author_id)
    GROUP BY circle_id
)
SELECT * FROM circles JOIN totals USING (circle_id)
