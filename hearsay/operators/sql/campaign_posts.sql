-- One row per campaign and post that it follows.
-- uses: memberships, lowered_posts
SELECT *, timezone('UTC', ts)::DATE AS day FROM memberships JOIN lowered_posts USING (post_id)
