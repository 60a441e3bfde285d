-- uses: scores_by_language as report_rows, reports
SELECT reports.campaign_id[1] AS campaign_id, reports.campaign_id[2] AS lang, * EXCLUDE (campaign_id) FROM reports
