SELECT CAST(NULL AS BLOB) AS "key", encode(CAST("value" AS VARCHAR)) AS "value" FROM rate_ticks
UNION ALL
SELECT CAST(NULL AS BLOB) AS "key", encode(CAST("value" AS VARCHAR)) AS "value" FROM rate_ticks
