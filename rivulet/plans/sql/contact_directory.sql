WITH lines AS (
  SELECT "timestamp", "partition", "offset", string_split(rtrim(decode("value"), ','), ',') AS parts
  FROM topic_records
  WHERE topic = 'hr.contacts' AND "value" IS NOT NULL
), contacts AS (
  SELECT "timestamp", "partition", "offset",
         trim(parts[3]) AS mail, trim(parts[1]) AS name, trim(parts[2]) AS department
  FROM lines
  WHERE len(parts) >= 3 AND contains(parts[3], '@')
)
SELECT mail, name, department, "timestamp" AS updated_at
FROM contacts
QUALIFY row_number() OVER (
  PARTITION BY mail
  ORDER BY "timestamp" DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST,
           name DESC, department DESC
) = 1
