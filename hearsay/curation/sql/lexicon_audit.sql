-- uses: token_rows, word_flags
SELECT lang, kind, word,
       CASE WHEN regexp_matches(word, '[\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]') THEN 'delimiter'
            WHEN word <> lower(word) OR regexp_matches(word, 'http.|[\x{10000}-\x{10FFFF}]') THEN 'altered'
            WHEN kind IN ('positive', 'negative') AND is_stop THEN 'stopped'
            WHEN kind IN ('positive', 'negative') AND on_positive AND on_negative THEN 'both'
            ELSE 'ok' END AS status,
       count(post_id) AS n, count(DISTINCT post_id) AS posts
FROM (SELECT DISTINCT * FROM lexicon) JOIN word_flags USING (lang, word) LEFT JOIN token_rows USING (lang, word)
GROUP BY ALL
