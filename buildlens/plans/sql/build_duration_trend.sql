-- Weekly median and 90th percentile of finished default-branch build durations in
-- whole seconds, with the change against the calendar week before.
WITH b AS (
  SELECT b.project_id, CAST(date_trunc('week', b.created_at) AS DATE) AS week,
         (epoch_us(b.finished_at) - epoch_us(b.started_at)) // 1000000 AS secs
  FROM builds b JOIN projects p ON p.id = b.project_id
  WHERE b.pr_number IS NULL AND b.branch = p.default_branch
    AND b.status IN ('succeeded', 'failed')
    AND b.started_at IS NOT NULL AND b.finished_at IS NOT NULL
    AND b.finished_at >= b.started_at
), w AS (
  SELECT project_id, week, count(*) AS builds,
         quantile_cont(secs, 0.5) AS median_secs, quantile_cont(secs, 0.9) AS p90_secs
  FROM b GROUP BY 1, 2
)
SELECT w.project_id, w.week, w.builds, w.median_secs, w.p90_secs,
       w.median_secs - prev.median_secs AS median_change_secs,
       w.p90_secs - prev.p90_secs AS p90_change_secs
FROM w LEFT JOIN w prev ON prev.project_id = w.project_id AND prev.week + 7 = w.week
