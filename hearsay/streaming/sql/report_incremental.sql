-- uses: history as report_rows, reports
SELECT * FROM reports
