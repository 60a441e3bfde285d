-- uses: scored_posts
SELECT post_id, lang, positive_words FROM scored_posts
