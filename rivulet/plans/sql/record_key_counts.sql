SELECT decode("key") AS "key", count(*) AS "count" FROM topic_records GROUP BY 1
