-- uses: kept_tokens, scored_posts, campaign_scores, memberships, campaign_terms
WITH uses AS (
    SELECT DISTINCT post_id, lang, word FROM kept_tokens WHERE is_neutral AND word <> ''
), candidates AS (
    SELECT campaign_id, lang, word, inside, anywhere - inside AS outside,
           (inside * all_posts) / (anywhere * own_posts) AS lift
    FROM (SELECT campaign_id, lang, word, count(*) AS inside FROM uses JOIN memberships USING (post_id) GROUP BY ALL)
    JOIN (SELECT lang, word, count(*) AS anywhere FROM uses GROUP BY ALL) USING (lang, word)
    JOIN (SELECT campaign_id, lang, count(*) AS own_posts FROM campaign_scores GROUP BY ALL) USING (campaign_id, lang)
    JOIN (SELECT lang, count(*) AS all_posts FROM scored_posts GROUP BY ALL) USING (lang)
    ANTI JOIN (SELECT campaign_id, unnest(words) AS word FROM campaign_terms) USING (campaign_id, word)
)
SELECT campaign_id, lang,
       row_number() OVER (PARTITION BY campaign_id, lang ORDER BY lift DESC, inside DESC, word)::INT AS place,
       word, inside, outside, lift
FROM candidates
WHERE inside >= 3 AND outside >= 1 AND lift > 1
QUALIFY place <= 10
