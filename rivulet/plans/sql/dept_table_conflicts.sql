WITH t AS (
  SELECT id, name,
         CASE WHEN regexp_matches(trim(id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM dept_table
)
SELECT k AS number, CASE WHEN k IS NULL THEN 'unusable_id' ELSE 'repeated_id' END AS issue,
       count(*) AS "rows", count(DISTINCT name) AS names
FROM t
GROUP BY k
HAVING k IS NULL OR count(*) >= 2
