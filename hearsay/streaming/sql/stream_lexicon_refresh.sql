-- uses: dated_tokens as flagged_tokens, campaign_scores
SELECT campaign_id, post_id, positives, negatives, neutrals, score FROM campaign_scores
