-- Each post in a supported language with its word lists and its score, also in hundredths.
-- uses: tokenized_posts, kept_tokens
WITH lists AS (
    SELECT post_id,
           list(word ORDER BY position) FILTER (is_positive) AS p,
           list(word ORDER BY position) FILTER (is_negative) AS n,
           list(word ORDER BY position) FILTER (is_neutral) AS u
    FROM kept_tokens
    GROUP BY post_id
)
SELECT tokenized_posts.*,
       coalesce(p, []) AS positive_words, coalesce(n, []) AS negative_words, coalesce(u, []) AS neutral_words,
       len(positive_words)::INT AS positives, len(negative_words)::INT AS negatives,
       len(neutral_words)::INT AS neutrals,
       (sign(positives - negatives) * 100 * CASE
           WHEN greatest(positives, negatives) = neutrals THEN 50
           WHEN neutrals = 0 THEN 100
           ELSE round((greatest(positives, negatives) / neutrals * 100)::VARCHAR::DECIMAL(38, 24), 2)::DECIMAL(14, 2)
       END)::BIGINT AS cents,
       cents / 100 AS score
FROM tokenized_posts LEFT JOIN lists USING (post_id)
WHERE lang IN ('en', 'fr', 'es', 'pt')
