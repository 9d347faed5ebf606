WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT "timestamp", CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), accepted AS (
  SELECT "timestamp", j->>'account' AS account, lower(j->>'action') AS "action",
         CASE WHEN json_type(j->'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN (j->>'amount')::DOUBLE END AS amount
  FROM parsed WHERE json_type(j->'account') = 'VARCHAR' AND json_type(j->'action') = 'VARCHAR'
)
SELECT account, CAST(timezone('UTC', "timestamp"::TIMESTAMPTZ) AS DATE) AS "day", count(*) AS records,
       coalesce(sum(amount) FILTER ("action" = 'purchase'), 0) AS purchased,
       coalesce(sum(amount) FILTER ("action" = 'refund'), 0) AS refunded
FROM accepted GROUP BY ALL
