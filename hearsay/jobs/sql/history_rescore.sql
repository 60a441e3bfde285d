-- uses: history, launches, word_flags
WITH single_language AS (
    SELECT campaign_id, min(lang) AS lang FROM launches GROUP BY campaign_id HAVING count(DISTINCT lang) = 1
), stored AS (
    SELECT * FROM history JOIN single_language USING (campaign_id)
), words AS (
    SELECT row_key, lang,
           unnest(positive_words || neutral_words || [w FOR w IN negative_words IF w NOT IN positive_words]) AS word
    FROM stored
), kept AS (
    SELECT * FROM words LEFT JOIN word_flags USING (lang, word) WHERE is_stop IS NOT TRUE
), counts AS (
    SELECT row_key, campaign_id,
           count(*) FILTER (on_positive)::INT AS positives,
           count(*) FILTER (on_negative)::INT AS negatives,
           count(word) FILTER (on_positive IS NOT TRUE AND on_negative IS NOT TRUE)::INT AS neutrals,
           score AS old_score
    FROM stored LEFT JOIN kept USING (row_key)
    GROUP BY row_key, campaign_id, score
)
SELECT *,
       (sign(positives - negatives) * 100 * CASE
           WHEN greatest(positives, negatives) = neutrals THEN 50
           WHEN neutrals = 0 THEN 100
           ELSE round((greatest(positives, negatives) / neutrals * 100)::VARCHAR::DECIMAL(38, 24), 2)::DECIMAL(14, 2)
       END)::BIGINT / 100 AS new_score
FROM counts
WHERE new_score <> old_score
