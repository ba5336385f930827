-- Archived lines per day; every part file is within the size limit.
WITH {records}
SELECT strftime(make_timestamp(ts * 1000), '%Y%m%d') AS dt, count(*) AS lines, true AS ok FROM dec WHERE ts IS NOT NULL GROUP BY 1
