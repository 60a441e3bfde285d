WITH last_edits AS (
    SELECT * FROM lexicon_edits
    QUALIFY row_number() OVER (PARTITION BY lang, kind, word ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT lang, kind, word, edited_at FROM last_edits WHERE listed
UNION
SELECT lang, kind, word, NULL FROM lexicon ANTI JOIN last_edits USING (lang, kind, word)
