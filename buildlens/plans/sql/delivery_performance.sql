-- Deployments per project and month, with median lead and restore times.
WITH runs AS (
  SELECT b.project_id, e.id, e.status, e.finished_at, epoch_us(e.finished_at) AS ended, epoch_us(b.created_at) AS created
  FROM build_effects e JOIN builds b ON b.id = e.build_id
  WHERE e.name = 'deploy' AND e.status IN ('succeeded', 'failed') AND e.finished_at IS NOT NULL
), timed AS (
  SELECT *, (SELECT min(n.ended) FROM runs n WHERE n.project_id = r.project_id AND n.status = 'succeeded'
             AND (n.ended > r.ended OR n.ended = r.ended AND n.id > r.id)) AS restored_at
  FROM runs r
)
SELECT project_id, CAST(date_trunc('month', finished_at) AS DATE) AS month, count(*) AS deployments,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'failed') / count(*) AS failure_rate,
       median(ended - created) FILTER (status = 'succeeded') / 1e6 AS lead_secs,
       median(restored_at - ended) FILTER (status = 'failed') / 1e6 AS restore_secs
FROM timed GROUP BY ALL
