-- One report per campaign_id of report_rows, a table that the statement using this one supplies.
WITH words AS (
    SELECT campaign_id, 'positive' AS side, unnest(positive_words) AS word FROM report_rows
    UNION ALL
    SELECT campaign_id, 'negative', unnest(negative_words) FROM report_rows
), counts AS (
    SELECT campaign_id, side, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL
), lists AS (
    SELECT campaign_id,
           list({'word': word, 'n': n} ORDER BY n DESC, word) FILTER (side = 'positive') AS positive,
           list({'word': word, 'n': n} ORDER BY n DESC, word) FILTER (side = 'negative') AS negative
    FROM counts
    GROUP BY campaign_id
), totals AS (
    SELECT campaign_id, count(*) AS posts, round(avg(cents))::BIGINT / 100 AS evaluation,
           strftime(timezone('UTC', min(ts)), '%Y-%m-%d-%H-%M') AS start_date,
           strftime(timezone('UTC', max(ts)), '%Y-%m-%d-%H-%M') AS stop_date
    FROM report_rows
    GROUP BY campaign_id
)
SELECT campaign_id, posts, coalesce(positive[:5], []) AS top_positive, coalesce(negative[:5], []) AS top_negative,
       evaluation, start_date, stop_date
FROM totals LEFT JOIN lists USING (campaign_id)
