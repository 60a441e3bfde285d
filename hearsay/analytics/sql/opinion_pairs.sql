-- uses: kept_tokens, memberships
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY position) AS place FROM kept_tokens WHERE word <> ''
), opinions AS (
    SELECT post_id, place, word, 'positive' AS polarity FROM placed WHERE is_positive
    UNION ALL
    SELECT post_id, place, word, 'negative' FROM placed WHERE is_negative
), pairs AS (
    SELECT post_id, polarity, opinions.word AS opinion,
           first(placed.word ORDER BY abs(placed.place - opinions.place), placed.place DESC) AS subject
    FROM opinions JOIN placed USING (post_id)
    WHERE is_neutral AND abs(placed.place - opinions.place) <= 3
    GROUP BY post_id, polarity, opinions.word, opinions.place
)
SELECT campaign_id, polarity, opinion, subject, count(*) AS n, count(DISTINCT post_id) AS posts
FROM pairs JOIN memberships USING (post_id)
GROUP BY ALL
HAVING count(DISTINCT post_id) >= 2
