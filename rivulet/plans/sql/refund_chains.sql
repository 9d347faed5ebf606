WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), accepted AS (
  SELECT "partition", "offset", "timestamp", j->>'account' AS account, lower(j->>'action') AS "action",
         CASE WHEN json_type(j->'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'amount')::DOUBLE END AS amount
  FROM parsed
  WHERE json_type(j->'account') = 'VARCHAR' AND json_type(j->'action') = 'VARCHAR'
), paired AS (
  SELECT *, lag("action") OVER w AS before, lag("timestamp") OVER w AS purchased_at, lag(amount) OVER w AS purchased
  FROM accepted WHERE "action" IN ('purchase', 'refund')
  WINDOW w AS (PARTITION BY account ORDER BY "timestamp", "partition", "offset")
)
SELECT account, timezone('UTC', purchased_at) AS purchased_at, timezone('UTC', "timestamp") AS refunded_at, purchased,
       amount AS refunded, "partition", "offset"
FROM paired WHERE "action" = 'refund' AND before = 'purchase' AND "timestamp" - purchased_at <= INTERVAL 24 HOUR
