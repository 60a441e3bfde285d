-- uses: launches
SELECT DISTINCT requested, lang, kind, word FROM launches JOIN lexicon USING (lang)
