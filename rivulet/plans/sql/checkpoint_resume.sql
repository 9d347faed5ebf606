SELECT timezone('UTC', "timestamp") AS "timestamp", "value" FROM rate_ticks
