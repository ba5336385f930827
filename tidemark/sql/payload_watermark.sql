-- Each good line with the watermark in force on arrival (3 s delay).
WITH {lines},
w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark FROM good)
SELECT seq, ts, watermark, coalesce(ts <= watermark, false) AS behind FROM w
