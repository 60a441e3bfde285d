-- The terms of each launch, as their distinct words in order.
-- uses: launches
SELECT DISTINCT campaign_id, lang, keywords,
       list_sort(list_distinct(
           regexp_extract_all(lower(piece), '[^\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]+')
       )) AS words
FROM (SELECT *, unnest(string_split(keywords, ',')) AS piece FROM launches)
WHERE len(words) > 0
