-- uses: term_matches
SELECT DISTINCT campaign_id, post_id FROM term_matches
