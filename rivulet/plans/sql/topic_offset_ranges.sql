SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) AS deliveries,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM topic_records
GROUP BY topic, "partition"
