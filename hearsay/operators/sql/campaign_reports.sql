-- uses: all_scores as report_rows, launches as expected, complete_reports
SELECT * FROM complete_reports
