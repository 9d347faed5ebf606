WITH lines AS (
  SELECT string_split(rtrim(decode("value"), ','), ',') AS parts
  FROM topic_records
  WHERE topic = 'hr.contacts' AND "value" IS NOT NULL
)
SELECT parts[1] AS "NAME", parts[2] AS "DEPARTMENT", parts[3] AS "MAIL"
FROM lines
WHERE len(parts) >= 3
