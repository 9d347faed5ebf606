SELECT CASE WHEN "value" < 20 THEN 'low' ELSE 'high' END AS branch,
       CAST(timezone('UTC', "timestamp") AS VARCHAR) AS "timestamp", CAST("value" AS VARCHAR) AS "value"
FROM rate_ticks
WHERE "value" < 20 OR "value" > 30
