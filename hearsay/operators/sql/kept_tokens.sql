-- The tokens that are no stop words, and the side or sides on which each counts.
-- uses: flagged_tokens
SELECT post_id, lang, word, position,
       coalesce(on_positive, false) AS is_positive,
       coalesce(on_negative, false) AS is_negative,
       NOT (is_positive OR is_negative) AS is_neutral
FROM flagged_tokens
WHERE is_stop IS NOT TRUE AND lang IN ('en', 'fr', 'es', 'pt')
