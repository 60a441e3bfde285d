-- The current rows of the keyed store as those of one campaign, with malformed cells as nulls.
-- uses: checked_writes
SELECT '' AS campaign_id, row_key, cents,
       string_split(positive_words, ',') AS positive_words,
       string_split(negative_words, ',') AS negative_words,
       CASE WHEN regexp_full_match(date_stamp, '[0-9]{4}(-[0-9]{2}){4}')
            THEN timezone('UTC', try_strptime(date_stamp, '%Y-%m-%d-%H-%M')) END AS ts
FROM checked_writes
WHERE is_current
