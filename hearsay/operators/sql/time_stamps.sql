SELECT DISTINCT post_id,
       strftime(utc, '%Y%m%d%H%M%S') || printf('%02d', millisecond(utc) % 1000) AS millisecond_stamp,
       strftime(utc, '%Y-%m-%d-%H-%M') AS minute_stamp,
       strftime(utc, '%Y-%m-%d-%H:%M:%S') AS second_stamp
FROM (SELECT post_id, timezone('UTC', ts) AS utc FROM posts)
