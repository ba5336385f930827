-- Every record decoded, bad when not a valid click.
WITH {records}
SELECT "partition", "offset",
       CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN url END AS url,
       CASE WHEN ok THEN time END AS time, CASE WHEN ok THEN ts END AS ts, NOT ok AS bad
FROM (SELECT *, coalesce(id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL, false) AS ok FROM dec)
