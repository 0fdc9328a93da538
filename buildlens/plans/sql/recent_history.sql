-- Last 10 non-PR default-branch builds per project, ascending by number.
WITH eligible AS (
  SELECT b.project_id, b.number, b.status,
         (epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1e6 AS secs,
         row_number() OVER (PARTITION BY b.project_id ORDER BY b.number DESC) AS rn
  FROM builds b JOIN projects p ON p.id = b.project_id
  WHERE b.pr_number IS NULL AND b.branch = p.default_branch
)
SELECT p.id AS project_id,
       coalesce((SELECT list({'number': e.number, 'status': e.status, 'secs': e.secs} ORDER BY e.number)
                 FROM eligible e WHERE e.project_id = p.id AND e.rn <= 10), []) AS history
FROM projects p
