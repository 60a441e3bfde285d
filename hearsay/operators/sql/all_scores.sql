-- Stored history and newly scored posts together.
-- uses: history, campaign_scores
SELECT campaign_id, ts, day, cents, positive_words, negative_words FROM history
UNION ALL
SELECT campaign_id, ts, day, cents, positive_words, negative_words FROM campaign_scores
