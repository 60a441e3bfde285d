-- uses: flat_rows
SELECT * EXCLUDE (write_id) FROM flat_rows QUALIFY write_id = max(write_id) OVER (PARTITION BY row_key)
