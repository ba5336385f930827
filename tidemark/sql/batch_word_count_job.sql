-- Final count of each word.
WITH {tokens}
SELECT word, count(*) AS cnt FROM tokens GROUP BY 1
