SELECT DISTINCT post_id, ts, lang, text FROM posts
