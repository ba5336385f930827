-- Each valid click's URL and its page.
WITH {clicks}
SELECT "partition", "offset", url,
       CASE WHEN strpos(url, '?') > 0 THEN substr(url, 1, strpos(url, '?') - 1) ELSE url END AS page
FROM clicks
