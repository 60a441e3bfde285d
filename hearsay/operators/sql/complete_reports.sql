-- The reports, and an empty one for each other campaign in expected, which the statement using this one supplies.
-- uses: reports
SELECT campaign_id, coalesce(posts, 0) AS posts,
       coalesce(top_positive, []) AS top_positive, coalesce(top_negative, []) AS top_negative,
       evaluation, start_date, stop_date
FROM reports FULL JOIN (SELECT DISTINCT campaign_id FROM expected) USING (campaign_id)
