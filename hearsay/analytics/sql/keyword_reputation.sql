-- uses: campaign_terms, term_matches, scored_posts
WITH found AS (
    SELECT campaign_id, words, cents, count(*) OVER (PARTITION BY campaign_id, post_id) AS finders
    FROM term_matches JOIN scored_posts USING (post_id, lang)
    WHERE words IS NOT NULL
)
SELECT campaign_id, array_to_string(words, ' ') AS term, count(cents) AS posts,
       count(*) FILTER (finders = 1) AS sole_posts, round(avg(cents))::BIGINT / 100 AS reputation
FROM (SELECT DISTINCT campaign_id, words FROM campaign_terms) LEFT JOIN found USING (campaign_id, words)
GROUP BY campaign_id, words
