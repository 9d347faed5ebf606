WITH e AS (
  SELECT logged_at, kind, body->>'$.id' AS id, body->>'$.runId' AS runId,
         TRY_CAST(json_extract(body, '$.batchId') AS BIGINT) AS batchId,
         body->>'$.exception' AS exception
  FROM listener_log
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), r AS (
  SELECT id, runId,
         count(*) FILTER (WHERE kind = 'terminated') AS terminated,
         count(*) FILTER (WHERE kind = 'terminated' AND exception IS NOT NULL) AS failed,
         count(DISTINCT CASE WHEN kind = 'progress' THEN batchId END) AS batches,
         min(logged_at) AS first_logged, max(logged_at) AS last_logged
  FROM e WHERE id IS NOT NULL AND runId IS NOT NULL
  GROUP BY id, runId
)
SELECT id, count(*) AS runs, sum(batches) AS batches,
       count(*) FILTER (WHERE failed > 0) AS failed_runs,
       count(*) FILTER (WHERE terminated = 0) AS open_runs,
       timezone('UTC', min(first_logged)) AS first_logged, timezone('UTC', max(last_logged)) AS last_logged
FROM r GROUP BY id
