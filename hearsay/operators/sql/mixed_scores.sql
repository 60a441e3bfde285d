-- All campaigns' scored rows as those of one campaign.
-- uses: campaign_scores
SELECT * REPLACE ('' AS campaign_id) FROM campaign_scores
