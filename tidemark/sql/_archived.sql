a AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS j FROM click_archive
),
archived AS (
  SELECT * FROM (
    SELECT CASE WHEN json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.id') END AS id,
      CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
      CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT)
           WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')
             THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
    FROM a
  ) WHERE id IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
)
