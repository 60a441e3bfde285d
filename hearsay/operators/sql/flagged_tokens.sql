-- Each token with the lists that hold it.
-- uses: token_rows, word_flags
SELECT * FROM token_rows LEFT JOIN word_flags USING (lang, word)
