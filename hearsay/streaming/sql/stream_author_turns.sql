-- uses: campaign_scores
WITH authors AS (
    SELECT campaign_id, author_id, count(*) AS opinions,
           first(score ORDER BY ts, post_id) AS first_score,
           last(score ORDER BY ts, post_id) AS latest_score,
           max(ts) AS latest_ts
    FROM campaign_scores
    WHERE author_id IS NOT NULL AND score <> 0
    GROUP BY campaign_id, author_id
)
SELECT campaign_id, author_id, if(latest_score > 0, 'won', 'lost') AS turn,
       opinions, first_score, latest_score, latest_ts
FROM authors
WHERE sign(first_score) <> sign(latest_score)
