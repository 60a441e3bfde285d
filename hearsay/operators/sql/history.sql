-- The valid current rows of the keyed store, typed.
-- uses: checked_writes
SELECT row_key, campaign_id, ts, timezone('UTC', ts)::DATE AS day, cents, cents / 100 AS score,
       if(positive_words = '', [], string_split(positive_words, ',')) AS positive_words,
       if(negative_words = '', [], string_split(negative_words, ',')) AS negative_words,
       if(neutral_words = '', [], string_split(neutral_words, ',')) AS neutral_words
FROM checked_writes
WHERE is_valid AND is_current
