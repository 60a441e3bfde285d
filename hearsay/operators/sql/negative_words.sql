-- uses: scored_posts
SELECT post_id, lang, negative_words FROM scored_posts
