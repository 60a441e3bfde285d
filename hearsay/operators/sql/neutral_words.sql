-- uses: scored_posts
SELECT post_id, lang, neutral_words FROM scored_posts
