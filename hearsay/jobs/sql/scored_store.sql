-- uses: campaign_scores
SELECT campaign_id, post_id, ts, lang, positive_words, negative_words, neutral_words, score FROM campaign_scores
