-- The archive without the lines whose JSON object has the id of a user who asked for deletion.
WITH parsed AS (SELECT value, dt, CASE WHEN json_valid(value) THEN value END AS j FROM click_archive)
SELECT value, dt FROM parsed
WHERE NOT coalesce(
  json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND json_extract_string(j, '$.id') IN ('u2626801993', 'u1302111034'), false
)
