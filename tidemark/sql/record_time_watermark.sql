-- Each record with the watermark from earlier record times (3 s delay).
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", epoch_us("timestamp") // 1000 AS t FROM click_records)
SELECT "partition", "offset", t,
       max(t) OVER (ORDER BY t, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark
FROM r
