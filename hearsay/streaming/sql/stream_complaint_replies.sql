-- uses: campaign_scores, distinct_posts
SELECT complaint.campaign_id, complaint.post_id, complaint.score,
       count(reply.post_id) AS answers,
       first(reply.post_id ORDER BY reply.ts, reply.post_id) AS first_answer_id,
       min(epoch_us(reply.ts) - epoch_us(complaint.ts)) // 1000 AS wait_ms
FROM campaign_scores AS complaint
LEFT JOIN distinct_posts AS reply
       ON reply.reply_to_id = complaint.post_id
      AND reply.post_id <> complaint.post_id
      AND reply.ts BETWEEN complaint.ts AND complaint.ts + INTERVAL 1 HOUR
      AND coalesce(reply.author_id <> complaint.author_id, true)
WHERE complaint.score < 0 AND complaint.repost_of_id IS NULL
GROUP BY ALL
