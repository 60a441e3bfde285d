-- uses: history
SELECT row_key, campaign_id, ts, positive_words, negative_words, neutral_words, score FROM history
