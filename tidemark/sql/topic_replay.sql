-- Every record with its key beside the decoded click.
WITH {records}
SELECT "partition", "offset", key_text AS key,
       CASE WHEN id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL THEN id END AS id,
       CASE WHEN id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL THEN url END AS url,
       CASE WHEN id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL THEN time END AS time,
       CASE WHEN id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL THEN ts END AS ts
FROM dec
