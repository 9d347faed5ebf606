SELECT "partition", "offset", decode("value") AS raw_value
FROM topic_records
WHERE topic = 'hr.contacts'
  AND ("value" IS NULL OR len(string_split(rtrim(decode("value"), ','), ',')) < 3)
