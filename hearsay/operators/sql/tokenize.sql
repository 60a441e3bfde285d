-- uses: tokenized_posts
SELECT post_id, tokens FROM tokenized_posts
