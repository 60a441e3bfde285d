-- uses: readable_cells as report_rows, one_campaign as expected, report_texts
SELECT report FROM report_texts
