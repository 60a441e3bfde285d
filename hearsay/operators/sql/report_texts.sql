-- Each report as JSON.
-- uses: complete_reports
SELECT campaign_id, posts,
       json_object(
           'top5Pos', [json_object(item.word, item.n) FOR item IN top_positive],
           'top5Neg', [json_object(item.word, item.n) FOR item IN top_negative],
           'evaluation', evaluation, 'startDate', start_date, 'stopDate', stop_date
       )::VARCHAR AS report
FROM complete_reports
