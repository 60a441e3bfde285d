-- uses: feed_messages
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       count(*) FILTER (kind = 'blank') AS blanks,
       count(*) FILTER (kind = 'post') AS posts,
       count(*) FILTER (kind = 'delete') AS deletes,
       count(*) FILTER (kind = 'limit') AS limits,
       count(*) FILTER (kind = 'broken') AS broken,
       count(*) FILTER (kind = 'post' AND line_id > first_line) AS repeats,
       coalesce(sum(withheld) FILTER (kind = 'limit'), 0)::BIGINT AS withheld
FROM (SELECT *, min(line_id) OVER (PARTITION BY kind, post_id) AS first_line FROM feed_messages)
GROUP BY ALL
