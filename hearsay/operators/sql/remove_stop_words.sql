-- uses: scored_posts, kept_tokens
SELECT post_id, lang, coalesce(kept, []) AS tokens
FROM scored_posts
LEFT JOIN (SELECT post_id, list(word ORDER BY position) AS kept FROM kept_tokens GROUP BY ALL) USING (post_id)
