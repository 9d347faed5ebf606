WITH names AS (
  SELECT departmentId, "timestamp" AS named_at, max(name) AS name FROM dept_stream
  WHERE departmentId IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), staff AS (SELECT DISTINCT "value", "timestamp", departmentId FROM staff_stream)
SELECT s."value", timezone('UTC', s."timestamp") AS "timestamp", s.departmentId, n.name,
       timezone('UTC', n.named_at) AS named_at
FROM staff s ASOF LEFT JOIN names n ON s.departmentId = n.departmentId AND s."timestamp" >= n.named_at
