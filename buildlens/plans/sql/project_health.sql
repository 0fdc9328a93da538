-- Median succeeded duration and pass rate over the last 30 finished default-branch
-- non-PR builds; cancelled builds use slots.
WITH fin AS (
  SELECT b.project_id, b.number, b.status,
         (epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1e6 AS secs,
         row_number() OVER (PARTITION BY b.project_id ORDER BY b.number DESC) AS rn
  FROM builds b JOIN projects p ON p.id = b.project_id
  WHERE b.status IN ('succeeded', 'failed', 'cancelled')
    AND b.pr_number IS NULL AND b.branch = p.default_branch
), agg AS (
  SELECT project_id,
         count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         quantile_cont(secs, 0.5) FILTER (WHERE status = 'succeeded') AS median_secs
  FROM fin WHERE rn <= 30 GROUP BY project_id
)
SELECT p.id AS project_id, coalesce(a.succeeded, 0) AS succeeded,
       coalesce(a.failed, 0) AS failed, a.median_secs,
       a.succeeded::DOUBLE / nullif(a.succeeded + a.failed, 0) AS pass_rate
FROM projects p LEFT JOIN agg a ON a.project_id = p.id
