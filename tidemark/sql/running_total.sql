-- Final value of the running count of valid clicks.
WITH {clicks}
SELECT count(*) AS cnt FROM clicks
