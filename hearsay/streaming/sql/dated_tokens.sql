-- Each token with the lists that held it when its post was written.
-- uses: token_rows, distinct_posts, word_flags
WITH decided AS (
    SELECT post_id, position, kind, arg_max(listed, (edited_at, edit_id)) AS listed
    FROM token_rows JOIN distinct_posts USING (post_id, lang) JOIN lexicon_edits USING (lang, word)
    WHERE edited_at <= ts
    GROUP BY ALL
), edited AS (
    SELECT post_id, position,
           bool_or(listed) FILTER (kind = 'stop') AS stop,
           bool_or(listed) FILTER (kind = 'positive') AS positive,
           bool_or(listed) FILTER (kind = 'negative') AS negative
    FROM decided
    GROUP BY ALL
)
SELECT post_id, lang, word, position, coalesce(stop, is_stop) AS is_stop,
       coalesce(positive, on_positive) AS on_positive, coalesce(negative, on_negative) AS on_negative
FROM token_rows LEFT JOIN word_flags USING (lang, word) LEFT JOIN edited USING (post_id, position)
