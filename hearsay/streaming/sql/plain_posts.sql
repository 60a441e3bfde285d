-- Every row as a post of its own, replays included.
SELECT * REPLACE (row_number() OVER (ORDER BY post_id) AS post_id) FROM posts
