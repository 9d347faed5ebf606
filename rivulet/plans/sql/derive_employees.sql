SELECT timezone('UTC', "timestamp") AS "timestamp", "value", 'firstName' || CAST("value" AS VARCHAR) AS firstName,
       'lastName' || CAST("value" AS VARCHAR) AS lastName, CAST(floor("value" / 10) AS BIGINT) AS departmentId
FROM rate_ticks
WHERE "value" % 10 <> 0
