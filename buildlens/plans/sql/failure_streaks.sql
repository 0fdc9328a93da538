-- Open runs of failures per project and attribute on the default branch: failed
-- results in builds numbered after the attribute's last pass.
WITH r AS (
  SELECT b.project_id, a.attr, a.build_id, b.number, b.created_at,
         a.status IN ('succeeded', 'skipped_local') AS passed
  FROM build_attributes a
  JOIN builds b ON b.id = a.build_id
  JOIN projects p ON p.id = b.project_id
  WHERE b.pr_number IS NULL AND b.branch = p.default_branch
    AND a.status IN ('succeeded', 'skipped_local', 'failed', 'failed_eval',
                     'dependency_failed', 'cached_failure')
), lp AS (
  SELECT project_id, attr, max(number) AS last_pass_number FROM r WHERE passed GROUP BY 1, 2
), f AS (
  SELECT r.*, lp.last_pass_number
  FROM r LEFT JOIN lp USING (project_id, attr)
  WHERE NOT r.passed AND (lp.last_pass_number IS NULL OR r.number > lp.last_pass_number)
)
SELECT project_id, attr, count(DISTINCT build_id) AS failed_builds,
       arg_min(number, (number, build_id)) AS since_number,
       arg_min(build_id, (number, build_id)) AS since_build_id,
       arg_min(created_at, (number, build_id)) AS since,
       max(number) AS latest_number, max(last_pass_number) AS last_pass_number
FROM f GROUP BY 1, 2
