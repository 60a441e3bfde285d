-- Scored rows under an id made of their campaign and language.
-- uses: campaign_scores
SELECT * REPLACE ([campaign_id, lang] AS campaign_id) FROM campaign_scores
