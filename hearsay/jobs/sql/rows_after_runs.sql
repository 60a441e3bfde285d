-- The rows that the shared store holds after each run, under the run's number.
-- uses: store_runs, launches, campaign_terms, term_matches, distinct_posts, campaign_scores
WITH run_terms AS (
    SELECT run, campaign_id, lang, coalesce(words, []) AS words
    FROM launches
    JOIN (SELECT run, requested FROM store_runs) USING (requested)
    LEFT JOIN campaign_terms USING (campaign_id, lang, keywords)
), arrivals AS (
    SELECT campaign_id, post_id, min(run) AS first_run
    FROM (SELECT * REPLACE (coalesce(words, []) AS words) FROM term_matches)
    JOIN run_terms USING (campaign_id, lang, words)
    JOIN distinct_posts USING (post_id, lang)
    GROUP BY campaign_id, post_id
)
SELECT run AS campaign_id, arrivals.campaign_id AS stored_campaign, ts, cents, positive_words, negative_words
FROM campaign_scores
JOIN arrivals USING (campaign_id, post_id)
JOIN (SELECT run FROM store_runs) ON run >= first_run
