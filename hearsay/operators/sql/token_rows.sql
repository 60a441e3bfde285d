-- One row per token of each post.
-- uses: tokenized_posts
SELECT post_id, lang, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS position FROM tokenized_posts
