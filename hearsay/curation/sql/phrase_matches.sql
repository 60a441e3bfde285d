-- uses: token_rows
WITH phrases AS (
    SELECT DISTINCT lang, kind,
           regexp_extract_all(lower(word), '[^\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]+') AS words
    FROM lexicon
    WHERE kind IN ('positive', 'negative') AND len(words) > 1
), occurrences AS (
    SELECT post_id, kind, words
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM phrases)
    JOIN token_rows USING (lang, word)
    GROUP BY post_id, kind, words, position - place
    HAVING count(*) = len(words)
)
SELECT post_id, kind, array_to_string(words, ' ') AS phrase, count(*)::INT AS n FROM occurrences GROUP BY ALL
