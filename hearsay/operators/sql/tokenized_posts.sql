-- Each text cleaned and split into tokens.
-- uses: lowered_posts
SELECT *,
       regexp_replace(
           regexp_replace(replace(lowered, chr(10), ''), 'http[^\s\x0B]+', '', 'g'),
           '[\x{10000}-\x{10FFFF}]', '', 'g'
       ) AS cleaned,
       rtrim(regexp_replace(cleaned, '[\s\x0B\[\]:,;''.<>=+!?\-/*@#|&()"“‘’»–❤⛽✅\x{FE0F}]+', ' ', 'g'), ' ') AS spaced,
       CASE WHEN spaced = '' AND cleaned <> '' THEN [] ELSE string_split(spaced, ' ') END AS tokens
FROM lowered_posts
