SELECT "key",
       list({'timestamp': "timestamp", 'value': "value", 'key': "key", 'data1': data1,
             'data2': data2, 'data3': data3}
            ORDER BY TRY_CAST(trim("value") AS DECIMAL(38, 0)), "timestamp", data1, data2, data3) AS events
FROM history_events
GROUP BY "key"
