-- The id under which mixed campaigns are reported.
SELECT '' AS campaign_id
