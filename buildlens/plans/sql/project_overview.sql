-- Dashboard rows for every enabled project (empty search).
WITH shown AS (SELECT * FROM projects WHERE enabled),
latest AS (
  SELECT project_id, arg_max(number, number) AS latest_number,
         arg_max(status, number) AS latest_status
  FROM builds GROUP BY project_id
), eligible AS (
  SELECT b.project_id, b.number, b.status,
         (epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1e6 AS secs,
         row_number() OVER (PARTITION BY b.project_id ORDER BY b.number DESC) AS rn
  FROM builds b JOIN projects p ON p.id = b.project_id
  WHERE b.pr_number IS NULL AND b.branch = p.default_branch
), hist AS (
  SELECT project_id,
         list({'number': number, 'status': status, 'secs': secs} ORDER BY number) AS history
  FROM eligible WHERE rn <= 10 GROUP BY project_id
), fin AS (
  SELECT b.project_id, b.number, b.status,
         (epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1e6 AS secs,
         row_number() OVER (PARTITION BY b.project_id ORDER BY b.number DESC) AS rn
  FROM builds b JOIN projects p ON p.id = b.project_id
  WHERE b.status IN ('succeeded', 'failed', 'cancelled')
    AND b.pr_number IS NULL AND b.branch = p.default_branch
), health AS (
  SELECT project_id,
         count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         quantile_cont(secs, 0.5) FILTER (WHERE status = 'succeeded') AS median_secs
  FROM fin WHERE rn <= 30 GROUP BY project_id
)
SELECT s.id AS project_id, s.owner, s.name,
       row_number() OVER (ORDER BY lower(s.owner), lower(s.name), s.id) AS position,
       l.latest_number, l.latest_status,
       coalesce(h.history, []) AS history,
       coalesce(x.succeeded, 0) AS succeeded, coalesce(x.failed, 0) AS failed,
       x.median_secs,
       x.succeeded::DOUBLE / nullif(x.succeeded + x.failed, 0) AS pass_rate
FROM shown s
LEFT JOIN latest l ON l.project_id = s.id
LEFT JOIN hist h ON h.project_id = s.id
LEFT JOIN health x ON x.project_id = s.id
