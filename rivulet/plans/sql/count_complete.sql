SELECT strftime(timezone('UTC', "timestamp"), '%M') AS "key", count(*) AS "count"
FROM rate_ticks
GROUP BY 1
