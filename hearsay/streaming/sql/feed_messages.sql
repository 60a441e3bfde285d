-- Each feed line with its kind and those of its fields that have the right type.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM feed_lines
), fields AS (
    SELECT *,
           [CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN try_cast(field::VARCHAR AS BIGINT) END
            FOR field IN json_extract(message, ['$.id', '$.user.id', '$.user.followers_count',
                '$.in_reply_to_status_id', '$.reposted_status.id', '$.delete.status.id', '$.limit.track'])] AS numbers,
           [CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' END
            FOR field IN json_extract(message, ['$.text', '$.lang', '$.timestamp_ms'])] AS strings
    FROM messages
)
SELECT line_id, received_at,
       numbers[1] AS post_id, numbers[2] AS author_id, numbers[3] AS followers, numbers[4] AS reply_to_id,
       numbers[5] AS repost_of_id, numbers[6] AS withdrawn_id, try_cast(numbers[7] AS INT) AS withheld,
       strings[1] AS text, strings[2] AS lang,
       CASE WHEN regexp_full_match(strings[3], '[0-9]{1,13}')
            THEN timezone('UTC', make_timestamp(strings[3]::BIGINT * 1000)) END AS ts,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
            WHEN post_id IS NOT NULL AND text IS NOT NULL AND ts IS NOT NULL THEN 'post'
            WHEN withdrawn_id IS NOT NULL THEN 'delete'
            WHEN withheld IS NOT NULL THEN 'limit'
            ELSE 'broken' END AS kind
FROM fields
