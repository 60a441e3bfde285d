-- uses: keyword_filter, memberships, distinct_posts
SELECT campaign_id, coalesce(distinct_posts.lang, 'und') AS lang, count(*) AS matched, count(is_kept) AS kept,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS share
FROM keyword_filter
JOIN distinct_posts USING (post_id)
LEFT JOIN (SELECT *, true AS is_kept FROM memberships) USING (campaign_id, post_id)
GROUP BY campaign_id, coalesce(distinct_posts.lang, 'und')
