-- uses: campaign_scores, time_stamps
SELECT campaign_id || millisecond_stamp AS row_key, post_id AS write_id, minute_stamp AS date_stamp,
       array_to_string(positive_words, ',') AS positive_words,
       array_to_string(negative_words, ',') AS negative_words,
       array_to_string(neutral_words, ',') AS neutral_words,
       score::VARCHAR AS score
FROM campaign_scores JOIN time_stamps USING (post_id)
