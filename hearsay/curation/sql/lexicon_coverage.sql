-- uses: scored_posts, kept_tokens
WITH dated AS (
    SELECT *, timezone('UTC', ts)::DATE AS day FROM scored_posts
), of_posts AS (
    SELECT lang, day, count(*) AS posts,
           count(*) FILTER (positives = 0 AND negatives = 0) AS silent_posts,
           count(*) FILTER (positives = negatives AND positives > 0) AS tied_posts,
           sum(len(tokens))::BIGINT AS tokens
    FROM dated
    GROUP BY lang, day
), of_words AS (
    SELECT lang, day, count(word) AS kept, count(*) FILTER (NOT is_neutral) AS opinion_tokens,
           count(DISTINCT word) FILTER (is_neutral AND word <> '') AS unknown_words
    FROM dated LEFT JOIN kept_tokens USING (post_id, lang)
    GROUP BY lang, day
)
SELECT of_posts.*, tokens - kept AS stop_tokens, opinion_tokens, unknown_words,
       opinion_tokens / nullif(kept, 0) AS coverage
FROM of_posts JOIN of_words USING (lang, day)
