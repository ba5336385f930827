-- Messages sent more than once: same key and value at several positions.
WITH {records}
SELECT key_text AS key, s AS value, count(*) AS copies FROM dec WHERE NOT no_value
GROUP BY 1, 2 HAVING count(*) >= 2
