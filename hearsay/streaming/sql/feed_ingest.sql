-- uses: feed_messages
SELECT post_id, ts, lang, text, author_id, followers, reply_to_id, repost_of_id, received_at AS arrived_at
FROM feed_messages
WHERE kind = 'post'
QUALIFY line_id = min(line_id) OVER (PARTITION BY post_id)
