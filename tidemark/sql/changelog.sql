-- Per-user count changes between snapshots every 1000 good lines.
WITH {lines},
blocks AS (SELECT (row_number() OVER (ORDER BY seq) - 1) // 1000 + 1 AS block, id FROM good),
per_block AS (SELECT block, id, count(*) AS delta FROM blocks GROUP BY 1, 2),
totals AS (SELECT *, sum(delta) OVER (PARTITION BY id ORDER BY block) AS new FROM per_block)
SELECT block, '+I' AS op, id, new AS cnt FROM totals WHERE new = delta
UNION ALL SELECT block, '-U', id, new - delta FROM totals WHERE new > delta
UNION ALL SELECT block, '+U', id, new FROM totals WHERE new > delta
