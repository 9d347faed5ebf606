WITH records AS (
  SELECT "partition", "offset", any_value(decode("value")) AS payload
  FROM topic_records
  WHERE topic = 'rate.ticks'
  GROUP BY ALL
), arrived AS (
  SELECT CASE WHEN regexp_full_match(payload, '0|-?[1-9][0-9]*') THEN TRY_CAST(payload AS BIGINT) END AS counter,
         count(*) AS n
  FROM records
  GROUP BY 1
), sent AS (
  SELECT "value" AS counter, count(*) AS n FROM rate_ticks WHERE "value" IS NOT NULL GROUP BY 1
)
SELECT counter, coalesce(sent.n, 0) AS sent, coalesce(arrived.n, 0) AS arrived,
       CASE WHEN counter IS NULL THEN 'unreadable'
            WHEN coalesce(arrived.n, 0) < coalesce(sent.n, 0) THEN 'missing'
            ELSE 'surplus' END AS issue
FROM sent FULL JOIN arrived USING (counter)
WHERE coalesce(sent.n, 0) <> coalesce(arrived.n, 0)
