WITH renamed AS (
  SELECT departmentId AS k, name FROM dept_stream WHERE departmentId IS NOT NULL AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY departmentId ORDER BY "timestamp" DESC, name DESC) = 1
), listed AS (
  SELECT TRY_CAST(trim(id) AS BIGINT) AS k, max(name) AS name FROM dept_table
  WHERE regexp_matches(trim(id), '^[+-]?[0-9]+$') GROUP BY 1
), staff AS (
  SELECT DISTINCT ON ("value") "value", "timestamp", departmentId FROM staff_stream
)
SELECT s."value", timezone('UTC', s."timestamp") AS "timestamp", s.departmentId, coalesce(r.name, l.name) AS name
FROM staff s LEFT JOIN renamed r ON s.departmentId = r.k LEFT JOIN listed l ON s.departmentId = l.k
