-- uses: plain_posts as distinct_posts, campaign_scores as report_rows, launches as expected, complete_reports
SELECT campaign_id, posts, top_positive, top_negative, evaluation FROM complete_reports
