-- uses: campaign_scores
SELECT campaign_id, count(*) AS posts, min(score) AS lowest,
       list_sort(list(score))[(count(*) + 9) // 10] AS p10,
       list_sort(list(score))[(count(*) + 1) // 2] AS median,
       list_sort(list(score))[(count(*) * 9 + 9) // 10] AS p90,
       max(score) AS highest,
       count(*) FILTER (abs(score) > 100) AS beyond_100,
       round(avg(cents))::BIGINT / 100 AS reputation,
       round(avg(greatest(least(cents, 10000), -10000)))::BIGINT / 100 AS capped_reputation
FROM campaign_scores
GROUP BY campaign_id
