WITH t AS (
  SELECT id, name,
         CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM dept_table
)
SELECT timezone('UTC', s."timestamp") AS "timestamp", s."value", s.firstName, s.lastName, s.departmentId,
       CASE WHEN s.departmentId IS NULL THEN 'null_department' ELSE 'unknown_department' END AS reason
FROM staff_stream s
WHERE s.departmentId IS NULL OR s.departmentId NOT IN (SELECT k FROM t WHERE k IS NOT NULL)
