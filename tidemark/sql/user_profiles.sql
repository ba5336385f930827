-- Per record key, the valid clicks since the last record without a value.
WITH {records},
r AS (
  SELECT key_text AS user_id, no_value, id, url, ts,
         row_number() OVER (ORDER BY t, "timestamp", "partition", "offset", topic) AS nth
  FROM dec WHERE key_text IS NOT NULL
),
gone AS (SELECT user_id, max(nth) AS gone FROM r WHERE no_value GROUP BY 1)
SELECT user_id, count(*) AS clicks, min(ts) AS first_ts, max(ts) AS last_ts,
       string_split(arg_max(url, (ts, nth)), '?')[1] AS last_page
FROM r LEFT JOIN gone USING (user_id)
WHERE id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL AND nth > coalesce(gone, 0) GROUP BY 1
