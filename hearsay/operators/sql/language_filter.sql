-- uses: launches
SELECT DISTINCT post_id, ts, lang, text FROM posts SEMI JOIN launches USING (lang) WHERE text IS NOT NULL
