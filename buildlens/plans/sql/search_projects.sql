-- Every project (empty search, any enabled state), ordered by owner and name ignoring case.
SELECT id AS project_id, owner || '/' || name AS full_name,
       row_number() OVER (ORDER BY lower(owner), lower(name), id) AS position
FROM projects
