-- Every write with the campaign and time in its key, and whether it is valid and current.
SELECT *,
       regexp_extract(row_key, '(?s).(20[0-9]{14,15})$', 1) AS stamp,
       left(row_key, length(row_key) - length(stamp)) AS campaign_id,
       timezone('UTC', try_strptime(stamp[:14], '%Y%m%d%H%M%S') + to_milliseconds(try_cast(stamp[15:] AS INT))) AS ts,
       CASE WHEN regexp_full_match(score, '-?[0-9]{1,6}\.[0-9]{1,2}')
            THEN (score::DECIMAL(12, 2) * 100)::BIGINT END AS cents,
       ts IS NOT NULL AND cents IS NOT NULL
           AND positive_words || negative_words || neutral_words IS NOT NULL AS is_valid,
       write_id = max(write_id) OVER (PARTITION BY row_key) AS is_current
FROM store_writes
