-- uses: campaign_scores
SELECT campaign_id, day, if(score > 0, 'positive', 'negative') AS side,
       row_number() OVER (PARTITION BY campaign_id, day, side ORDER BY abs(score) DESC, ts, post_id)::INT AS place,
       post_id, author_id, score, text
FROM campaign_scores
WHERE score <> 0 AND repost_of_id IS NULL
QUALIFY place <= 5
