SELECT CAST(timezone('UTC', "timestamp") AS VARCHAR) AS "timestamp", CAST("value" AS VARCHAR) AS "value"
FROM rate_ticks
