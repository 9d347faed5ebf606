WITH t AS (
  SELECT id, name,
         CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM dept_table
)
SELECT timezone('UTC', s."timestamp") AS "timestamp", s."value", s.firstName, s.lastName, s.departmentId, t.id, t.name
FROM staff_stream s FULL JOIN t ON s.departmentId = t.k
