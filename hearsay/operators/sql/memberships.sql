-- The posts that each campaign follows.
-- uses: term_matches, distinct_posts
SELECT DISTINCT campaign_id, post_id FROM term_matches JOIN distinct_posts USING (post_id, lang)
