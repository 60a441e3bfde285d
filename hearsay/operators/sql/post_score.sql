-- uses: scored_posts
SELECT post_id, lang, positives, negatives, neutrals, score FROM scored_posts
