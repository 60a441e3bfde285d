-- uses: tokenized_posts
SELECT post_id, cleaned FROM tokenized_posts
