WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", "value", try(decode("value")) AS payload
  FROM topic_records WHERE topic = 'app.activity'
), parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM records
), judged AS (
  SELECT *, CASE WHEN "value" IS NULL THEN 'no_value'
                 WHEN payload IS NULL THEN 'not_utf8'
                 WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
                 WHEN json_type(j->'account') IS DISTINCT FROM 'VARCHAR'
                   OR json_type(j->'action') IS DISTINCT FROM 'VARCHAR' THEN 'missing_field' END AS problem
  FROM parsed
), members AS (
  SELECT *, CASE WHEN problem IS NULL THEN j END AS o FROM judged
)
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", o->>'account' AS account, o->>'action' AS "action",
       CASE WHEN json_type(o->'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (o->>'amount')::DOUBLE END AS amount,
       CASE WHEN regexp_full_match(o->>'at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN timezone('UTC', try_cast(o->>'at' AS TIMESTAMPTZ)) END AS "at",
       problem, CASE WHEN problem IS NOT NULL THEN "value" END AS raw
FROM members
