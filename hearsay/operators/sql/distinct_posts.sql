-- Each post once.
SELECT DISTINCT * FROM posts
