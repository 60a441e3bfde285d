-- uses: lexicon_merge, token_rows, campaign_scores
WITH kinds AS (
    SELECT lang, word, list(kind) AS kinds FROM lexicon_merge GROUP BY ALL
), counts AS (
    SELECT post_id,
           count(*) FILTER ('positive' IN kinds) AS p,
           count(*) FILTER ('negative' IN kinds) AS n,
           count(*) FILTER (kinds IS NULL) AS u
    FROM token_rows LEFT JOIN kinds USING (lang, word)
    WHERE kinds IS NULL OR 'stop' NOT IN kinds
    GROUP BY post_id
), rescored AS (
    SELECT post_id,
           (sign(p - n) * 100 * CASE
               WHEN greatest(p, n) = u THEN 50
               WHEN u = 0 THEN 100
               ELSE round((greatest(p, n) / u * 100)::VARCHAR::DECIMAL(38, 24), 2)::DECIMAL(14, 2)
           END)::BIGINT AS new_cents
    FROM counts
)
SELECT campaign_id, lang, count(*) AS posts,
       count(*) FILTER (new_cents > cents) AS raised,
       count(*) FILTER (new_cents < cents) AS lowered,
       count(*) FILTER (new_cents * cents < 0) AS reversed,
       round(avg(cents))::BIGINT / 100 AS reputation_before,
       round(avg(coalesce(new_cents, 0)))::BIGINT / 100 AS reputation_after
FROM campaign_scores LEFT JOIN rescored USING (post_id)
GROUP BY ALL
