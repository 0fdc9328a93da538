-- Default deploy settings: succeeded non-PR default-branch builds whose effects have not started.
SELECT b.id AS build_id FROM builds b JOIN projects p ON p.id = b.project_id
WHERE b.status = 'succeeded' AND NOT b.effects_started AND b.pr_number IS NULL
  AND b.branch = p.default_branch
