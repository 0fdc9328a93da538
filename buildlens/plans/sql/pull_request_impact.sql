-- Jobs that differ between each pull request's last judged build and its target branch.
WITH judged AS (
  SELECT * FROM builds WHERE status IN ('succeeded', 'failed') AND eval_completed
), pulls AS (
  SELECT * FROM judged WHERE pr_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project_id, pr_number ORDER BY number DESC, id DESC) = 1
), pairs AS (
  SELECT p.project_id, p.pr_number, p.id AS build_id, b.id AS base_build_id
  FROM pulls p JOIN judged b ON b.project_id = p.project_id AND b.branch = p.branch
    AND b.pr_number IS NULL AND (b.number, b.id) < (p.number, p.id)
  QUALIFY row_number() OVER (PARTITION BY p.project_id, p.pr_number ORDER BY b.number DESC, b.id DESC) = 1
), jobs AS (
  SELECT build_id, attr, arg_max(status, id) AS status FROM build_attributes GROUP BY 1, 2
), old AS (
  SELECT pairs.*, attr, status FROM pairs JOIN jobs ON jobs.build_id = base_build_id
), new AS (
  SELECT pairs.*, attr, status FROM pairs JOIN jobs ON jobs.build_id = pairs.build_id
), compared AS (
  SELECT project_id, pr_number, attr, build_id, base_build_id,
    CASE WHEN old.status IS NULL THEN 'added'
         WHEN new.status IS NULL THEN 'removed'
         WHEN old.status IN ('succeeded', 'skipped_local')
          AND new.status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure') THEN 'broken'
         WHEN new.status IN ('succeeded', 'skipped_local')
          AND old.status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure') THEN 'fixed' END AS change,
    old.status AS base_status, new.status AS pr_status
  FROM old FULL JOIN new USING (project_id, pr_number, build_id, base_build_id, attr)
)
SELECT * FROM compared WHERE change IS NOT NULL
