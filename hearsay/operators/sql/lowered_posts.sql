-- Each post that has a text, with that text in Unicode lower case.
-- DuckDB lowers letter by letter, so the dotted capital I and the final sigma are dealt with first.
-- uses: distinct_posts
SELECT *,
       lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered
FROM distinct_posts
WHERE text IS NOT NULL
