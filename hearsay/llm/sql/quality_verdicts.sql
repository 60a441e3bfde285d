WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT text_no, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM words
    WINDOW onward AS (PARTITION BY text_no ORDER BY place)
), repeats AS (
    SELECT text_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY text_no, content) > 1),
        range(3) AS steps(step)
    GROUP BY text_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0)
            AS dup_line_chars,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        length(regexp_replace(body, '[\p{L}\p{M}\x20\x09-\x0D]+', '', 'g')) AS n_non_letters
    FROM texts LEFT JOIN repeats USING (text_no)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * word_chars)::BIGINT
        + 16 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::BIGINT
        + 32 * (100 * n_capitals > 40 * word_chars)::BIGINT
        + 64 * (100 * n_non_letters > 40 * word_chars)::BIGINT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits & 3 != 0 AS base_failed,
    failure_bits = 0 AS kept, failure_bits, 3 AS policy_version
FROM ledger
