WITH names AS (
  SELECT departmentId, "timestamp", max(name) AS name FROM dept_stream
  WHERE departmentId IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM names
  QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY departmentId ORDER BY "timestamp")
)
SELECT departmentId, name, timezone('UTC', "timestamp") AS valid_from,
       timezone('UTC', lead("timestamp") OVER (PARTITION BY departmentId ORDER BY "timestamp")) AS valid_to
FROM starts
