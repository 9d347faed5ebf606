WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), accepted AS (
  SELECT "partition", "offset", "timestamp", j->>'account' AS account, lower(j->>'action') AS "action" FROM parsed
  WHERE json_type(j->'account') = 'VARCHAR' AND json_type(j->'action') = 'VARCHAR'
), days AS (
  SELECT DISTINCT account, CAST(timezone('UTC', "timestamp"::TIMESTAMPTZ) AS DATE) AS "day" FROM accepted
), firsts AS (SELECT *, min("day") OVER (PARTITION BY account) AS first_day FROM days)
SELECT first_day, CAST("day" - first_day AS INTEGER) AS days_after, count(*) AS accounts FROM firsts GROUP BY ALL
