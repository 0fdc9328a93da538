-- Distinct built branches under no extra rules: the default branch and merge-queue
-- branches may build; only the default branch gets the flags.
SELECT DISTINCT b.project_id, b.branch,
  coalesce(b.branch = p.default_branch OR starts_with(b.branch, 'gh-readonly-queue/'), false) AS allowed,
  coalesce(b.branch = p.default_branch, false) AS register_gcroots,
  coalesce(b.branch = p.default_branch, false) AS update_outputs
FROM builds b LEFT JOIN projects p ON p.id = b.project_id
