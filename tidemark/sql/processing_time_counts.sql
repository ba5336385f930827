-- Good lines per user, summed over arrival-time windows.
WITH {lines}
SELECT id, count(*) AS cnt FROM good GROUP BY 1
