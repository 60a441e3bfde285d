-- uses: campaign_scores
SELECT campaign_id, day, count(*) AS posts, sum(positives)::BIGINT AS positives, sum(negatives)::BIGINT AS negatives,
       sum(neutrals)::BIGINT AS neutrals, sum(cents) / 100 AS score_sum
FROM campaign_scores
GROUP BY campaign_id, day
