-- uses: rows_after_runs as report_rows, store_runs as expected, report_texts
WITH campaign_counts AS (
    SELECT campaign_id, count(DISTINCT stored_campaign) AS campaigns FROM report_rows GROUP BY campaign_id
)
SELECT run, requested, posts AS stored, coalesce(campaigns, 0) AS campaigns, report
FROM expected JOIN report_texts USING (campaign_id) LEFT JOIN campaign_counts USING (campaign_id)
