-- Lines that do not parse, with the reason.
WITH {lines}
SELECT seq, line, CASE WHEN n < 3 THEN 'fields' ELSE 'ts' END AS reason FROM parsed WHERE f3_ts IS NULL
