WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), accepted AS (
  SELECT "partition", "offset", "timestamp", j->>'account' AS account, lower(j->>'action') AS "action" FROM parsed
  WHERE json_type(j->'account') = 'VARCHAR' AND json_type(j->'action') = 'VARCHAR'
), ends AS (
  SELECT account, "timestamp" AS quiet_since,
         lead("timestamp") OVER (PARTITION BY account ORDER BY "timestamp", "partition", "offset") AS resumed_at
  FROM accepted
)
SELECT account, timezone('UTC', quiet_since) AS quiet_since, timezone('UTC', resumed_at) AS resumed_at FROM ends
WHERE coalesce(resumed_at, (SELECT max("timestamp") FROM records)) - quiet_since > INTERVAL 2 DAY
