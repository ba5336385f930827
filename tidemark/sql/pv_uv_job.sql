-- The page-view job's five outputs per 10-second record-time window.
WITH {clicks},
c AS (
  SELECT t - ((t % 10000) + 10000) % 10000 AS window_start, id,
         CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page
  FROM clicks
)
SELECT 'user_page' AS output, window_start, window_start + 10000 AS window_end, id, page, count(*) AS cnt FROM c GROUP BY 2, 3, 4, 5
UNION ALL SELECT 'user', window_start, window_start + 10000, id, NULL, count(*) FROM c GROUP BY 2, 3, 4
UNION ALL SELECT 'page', window_start, window_start + 10000, NULL, page, count(*) FROM c GROUP BY 2, 3, 5
UNION ALL SELECT 'pv', window_start, window_start + 10000, NULL, NULL, count(*) FROM c GROUP BY 2, 3
UNION ALL SELECT 'uv', window_start, window_start + 10000, NULL, NULL, count(DISTINCT id) FROM c GROUP BY 2, 3
