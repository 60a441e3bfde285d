SELECT row_key, write_id, date_stamp, positive_words, negative_words, neutral_words, score
FROM store_writes
QUALIFY write_id = max(write_id) OVER (PARTITION BY row_key)
