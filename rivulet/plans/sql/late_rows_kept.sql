WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         date_trunc('minute', timezone('UTC', "timestamp")) AS window_start
  FROM topic_records
), judged AS (
  SELECT *, coalesce(timezone('UTC', max("timestamp") OVER w) >= window_start + INTERVAL 70 SECOND, false) AS too_late
  FROM records
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, "partition", window_start, count(*) FILTER (NOT too_late) AS counted, count(*) FILTER (too_late) AS late
FROM judged GROUP BY ALL
