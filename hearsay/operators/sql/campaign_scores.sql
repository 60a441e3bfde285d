-- One scored row per campaign and post that it follows.
-- uses: memberships, scored_posts
SELECT *, timezone('UTC', ts)::DATE AS day FROM memberships JOIN scored_posts USING (post_id)
