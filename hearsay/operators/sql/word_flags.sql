-- The lists that hold each word.
SELECT lang, word,
       bool_or(kind = 'stop') AS is_stop,
       bool_or(kind = 'positive') AS on_positive,
       bool_or(kind = 'negative') AS on_negative
FROM lexicon
GROUP BY ALL
