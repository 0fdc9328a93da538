-- Latest build per project (highest number) and per commit (highest id).
SELECT 'project' AS kind, project_id, CAST(project_id AS VARCHAR) AS key_value,
       arg_max(id, number) AS build_id
FROM builds GROUP BY project_id
UNION ALL
SELECT 'commit' AS kind, project_id, commit_sha AS key_value, max(id) AS build_id
FROM builds GROUP BY project_id, commit_sha
