-- Each post with each term that matches it, in any language. A launch without terms matches with null words.
-- uses: lowered_posts, launches, campaign_terms
WITH post_words AS (
    SELECT DISTINCT post_id,
           unnest(regexp_extract_all(lowered, '[^\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]+')) AS word
    FROM lowered_posts
), term_words AS (
    SELECT DISTINCT campaign_id, lang, words, unnest(words) AS word FROM campaign_terms
)
SELECT campaign_id, lang, words, post_id
FROM term_words JOIN post_words USING (word)
GROUP BY campaign_id, lang, words, post_id
HAVING count(*) = len(words)
UNION
SELECT campaign_id, open.lang, NULL, post_id
FROM (FROM launches ANTI JOIN campaign_terms USING (keywords)) AS open, lowered_posts
