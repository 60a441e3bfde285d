-- uses: scored_store
SELECT * FROM scored_store
