WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM topic_records
), prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM records
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", epoch_us(before) - epoch_us("timestamp") AS lag_us
FROM prior
WHERE epoch_us(before) - epoch_us("timestamp") > 10000000
