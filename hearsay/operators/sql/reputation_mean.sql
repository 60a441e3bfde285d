-- uses: readable_cells
SELECT count(cents) AS posts, round(avg(cents))::BIGINT / 100 AS evaluation FROM readable_cells
