-- First page (50 rows) of builds joined to their project, newest id first.
WITH j AS (
  SELECT b.id AS build_id, b.number, b.status, p.forge, p.owner, p.name
  FROM builds b JOIN projects p ON p.id = b.project_id
)
SELECT build_id, number, status, forge, owner, name,
       (SELECT count(*) FROM j) > 50 AS has_more
FROM j ORDER BY build_id DESC LIMIT 50
