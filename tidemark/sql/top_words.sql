-- The twenty most frequent words.
WITH {tokens},
c AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rn, word, cnt FROM c
ORDER BY cnt DESC, word LIMIT 20
