-- uses: feed_ingest as distinct_posts, campaign_scores as report_rows, launches as expected, report_texts
SELECT * FROM report_texts
