-- uses: history
WITH totals AS (
    SELECT campaign_id, count(*) AS all_posts, sum(cents) AS all_cents FROM history GROUP BY ALL
)
SELECT campaign_id, word, count(*) AS posts,
       count(*) FILTER (cents > 0) AS positive_posts,
       count(*) FILTER (cents < 0) AS negative_posts,
       round(avg(cents))::BIGINT / 100 AS reputation,
       round((all_cents - sum(cents)) / nullif(all_posts - count(*), 0))::BIGINT / 100 AS reputation_without
FROM (SELECT campaign_id, cents, unnest(list_distinct(neutral_words)) AS word FROM history)
JOIN totals USING (campaign_id)
WHERE word <> ''
GROUP BY campaign_id, word, all_posts, all_cents
HAVING count(*) >= 5
