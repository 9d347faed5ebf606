WITH t AS (
  SELECT id, name,
         CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM dept_table
)
SELECT s.departmentId, count(DISTINCT s."value") AS employees
FROM staff_stream s
WHERE s.departmentId IN (SELECT k FROM t WHERE k IS NOT NULL)
GROUP BY s.departmentId
