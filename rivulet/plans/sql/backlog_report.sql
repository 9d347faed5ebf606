WITH p AS (
  SELECT seq, body FROM listener_log
  WHERE kind = 'progress' AND json_valid(body) AND json_type(body) = 'OBJECT'
), f AS (
  SELECT seq, body->>'$.id' AS id, body->>'$.runId' AS runId, body->>'$.name' AS name,
         TRY_CAST(json_extract(body, '$.batchId') AS BIGINT) AS batchId,
         body->>'$.timestamp' AS ts_text,
         TRY_CAST(json_extract(body, '$.numInputRows') AS BIGINT) AS numInputRows,
         TRY_CAST(json_extract(body, '$.inputRowsPerSecond') AS DOUBLE) AS inputRowsPerSecond,
         TRY_CAST(json_extract(body, '$.processedRowsPerSecond') AS DOUBLE) AS processedRowsPerSecond,
         TRY_CAST(json_extract(body, '$.durationMs.triggerExecution') AS BIGINT) AS trigger_ms,
         json_array_length(body, '$.stateOperators') AS n_ops,
         coalesce(list_sum(TRY_CAST(json_extract(body, '$.stateOperators[*].numRowsTotal') AS BIGINT[])), 0) AS state_rows,
         coalesce(list_sum(TRY_CAST(json_extract(body, '$.stateOperators[*].numRowsDroppedByWatermark') AS BIGINT[])), 0) AS dropped
  FROM p
), b AS (
  SELECT * FROM f WHERE id IS NOT NULL AND runId IS NOT NULL AND batchId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY runId, batchId ORDER BY seq) = 1
)
SELECT id, count(*) AS rated_batches,
       count(*) FILTER (WHERE processedRowsPerSecond < inputRowsPerSecond) AS behind_batches,
       min(CASE WHEN inputRowsPerSecond > 0 THEN processedRowsPerSecond / inputRowsPerSecond END) AS worst_ratio
FROM b
WHERE inputRowsPerSecond IS NOT NULL AND processedRowsPerSecond IS NOT NULL
GROUP BY id
