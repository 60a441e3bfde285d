-- uses: scored_posts
SELECT post_id, lang, positive_words, negative_words, neutral_words FROM scored_posts
