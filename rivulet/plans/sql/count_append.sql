SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS window_start,
       date_trunc('minute', timezone('UTC', "timestamp")) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS "count"
FROM rate_ticks
GROUP BY 1, 2
