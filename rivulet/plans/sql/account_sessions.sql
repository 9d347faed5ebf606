WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), accepted AS (
  SELECT "partition", "offset", "timestamp", j->>'account' AS account, lower(j->>'action') AS "action" FROM parsed
  WHERE json_type(j->'account') = 'VARCHAR' AND json_type(j->'action') = 'VARCHAR'
), marked AS (
  SELECT *, "timestamp" - lag("timestamp") OVER w < INTERVAL 30 MINUTE AS goes_on FROM accepted
  WINDOW w AS (PARTITION BY account ORDER BY "timestamp", "partition", "offset")
), numbered AS (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY account ORDER BY "timestamp", "partition", "offset") AS visit FROM marked
)
SELECT account, timezone('UTC', min("timestamp")) AS session_start, timezone('UTC', max("timestamp")) AS session_end,
       count(*) AS records, count(*) FILTER ("action" = 'purchase') AS purchases
FROM numbered GROUP BY account, visit
