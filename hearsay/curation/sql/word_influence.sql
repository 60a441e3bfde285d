-- uses: kept_tokens, campaign_scores
WITH uses AS (
    SELECT post_id, word, count(*) AS times,
           count(*) FILTER (is_positive) AS as_positive, count(*) FILTER (is_negative) AS as_negative
    FROM kept_tokens
    WHERE NOT is_neutral
    GROUP BY ALL
), unlisted AS (
    SELECT campaign_id, lang, word, cents,
           positives - as_positive AS p, negatives - as_negative AS n, neutrals + times AS u,
           (sign(p - n) * 100 * CASE
               WHEN greatest(p, n) = u THEN 50
               WHEN u = 0 THEN 100
               ELSE round((greatest(p, n) / u * 100)::VARCHAR::DECIMAL(38, 24), 2)::DECIMAL(14, 2)
           END)::BIGINT AS new_cents
    FROM campaign_scores JOIN uses USING (post_id)
)
SELECT campaign_id, lang, word, count(*) AS posts,
       count(*) FILTER (sign(new_cents) <> sign(cents)) AS sign_changes,
       sum(new_cents - cents) / (all_posts * 100) AS shift
FROM unlisted JOIN (SELECT campaign_id, count(*) AS all_posts FROM campaign_scores GROUP BY ALL) USING (campaign_id)
GROUP BY campaign_id, lang, word, all_posts
