-- No allow lists: every project passes.
SELECT id AS project_id FROM projects
