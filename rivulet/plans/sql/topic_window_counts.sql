WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM topic_records
)
SELECT topic, date_trunc('minute', timezone('UTC', "timestamp")) AS window_start,
       count(*) AS records
FROM records
GROUP BY 1, 2
