-- uses: feed_ingest as distinct_posts, campaign_scores, feed_messages
SELECT campaign_id, post_id, ts, score
FROM campaign_scores
WHERE post_id NOT IN (SELECT withdrawn_id FROM feed_messages WHERE kind = 'delete')
