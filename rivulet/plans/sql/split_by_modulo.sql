SELECT timezone('UTC', "timestamp") AS "timestamp", "value", CASE WHEN "value" % 10 = 0 THEN 'department' ELSE 'employee' END AS side
FROM rate_ticks
