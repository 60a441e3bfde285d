-- The distinct launches, with the language that each works in.
SELECT DISTINCT campaign_id, keywords, lang AS requested,
       CASE WHEN lang IN ('en', 'fr', 'es', 'pt') THEN lang ELSE 'en' END AS lang
FROM campaigns
