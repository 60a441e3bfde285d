-- Each scored post on which more raters gave one verdict than any other.
-- uses: scored_posts
WITH final AS (
    SELECT post_id, rater_id, arg_max(verdict, rating_id) AS label
    FROM post_ratings
    WHERE verdict IN ('positive', 'neutral', 'negative')
    GROUP BY ALL
), leading_labels AS (
    SELECT post_id, label FROM final GROUP BY post_id, label
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY post_id)
)
SELECT * FROM scored_posts JOIN leading_labels USING (post_id) QUALIFY count(*) OVER (PARTITION BY post_id) = 1
