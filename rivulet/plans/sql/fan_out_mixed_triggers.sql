SELECT 'default' AS query, CAST(timezone('UTC', "timestamp") AS VARCHAR) AS "timestamp", CAST("value" AS VARCHAR) AS "value"
FROM rate_ticks
UNION ALL
SELECT 'once' AS query, CAST(timezone('UTC', "timestamp") AS VARCHAR) AS "timestamp", CAST("value" AS VARCHAR) AS "value"
FROM rate_ticks
UNION ALL
SELECT 'interval' AS query, CAST(timezone('UTC', "timestamp") AS VARCHAR) AS "timestamp", CAST("value" AS VARCHAR) AS "value"
FROM rate_ticks
