-- One run per language as typed, then a backfill if anything is stored. Each run is reported on like a campaign.
-- uses: memberships
SELECT (row_number() OVER (ORDER BY requested NULLS LAST))::INTEGER AS run, run AS campaign_id, requested
FROM (SELECT lang AS requested FROM campaigns UNION SELECT NULL FROM memberships)
