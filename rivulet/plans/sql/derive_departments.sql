SELECT timezone('UTC', "timestamp") AS "timestamp", 'name' || CAST("value" // 10 AS VARCHAR) AS name, "value" // 10 AS departmentId
FROM rate_ticks
WHERE "value" % 10 = 0
