WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "key"
                               ORDER BY TRY_CAST(trim("value") AS DECIMAL(38, 0)) DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY "key") AS total
  FROM history_events
)
SELECT "key", any_value(total) AS total,
       list({'timestamp': "timestamp", 'value': "value", 'key': "key", 'data1': data1,
             'data2': data2, 'data3': data3}
            ORDER BY TRY_CAST(trim("value") AS DECIMAL(38, 0)), "timestamp", data1, data2, data3) AS events
FROM ranked
WHERE r <= 100
GROUP BY "key"
