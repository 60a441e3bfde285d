-- uses: campaign_scores
SELECT CASE grouping(campaign_id, lang, day)
           WHEN 0 THEN 'campaign_lang_day' WHEN 1 THEN 'campaign_lang' WHEN 3 THEN 'campaign' WHEN 5 THEN 'lang'
           ELSE 'all' END AS grain,
       campaign_id, lang, day, count(*) AS scored, count(DISTINCT post_id) AS posts,
       count(*) FILTER (score > 0) AS positive,
       count(*) FILTER (score < 0) AS negative,
       count(*) FILTER (score = 0) AS zero,
       round(avg(cents))::BIGINT / 100 AS reputation
FROM campaign_scores
GROUP BY GROUPING SETS ((campaign_id, lang, day), (campaign_id, lang), (campaign_id), (lang), ())
HAVING count(*) > 0
