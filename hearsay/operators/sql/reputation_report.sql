-- uses: mixed_scores as report_rows, one_campaign as expected, complete_reports
SELECT * EXCLUDE (campaign_id) FROM complete_reports
