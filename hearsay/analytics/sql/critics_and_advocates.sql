-- uses: campaign_scores
WITH authors AS (
    SELECT campaign_id, author_id, count(*) AS posts, sum(sign(cents))::BIGINT AS balance,
           round(avg(cents))::BIGINT / 100 AS reputation,
           last(followers ORDER BY ts, post_id) FILTER (followers IS NOT NULL) AS followers
    FROM campaign_scores
    WHERE author_id IS NOT NULL
    GROUP BY campaign_id, author_id
)
SELECT campaign_id, if(balance > 0, 'advocate', 'critic') AS side,
       row_number() OVER (PARTITION BY campaign_id, side ORDER BY abs(balance) DESC, author_id)::INT AS place,
       author_id, posts, balance, reputation, followers
FROM authors
WHERE balance <> 0
QUALIFY place <= 10
