-- Pages of 50 builds per project by descending number.
WITH r AS (
  SELECT id AS build_id, project_id,
         row_number() OVER (PARTITION BY project_id ORDER BY number DESC) AS position,
         count(*) OVER (PARTITION BY project_id) AS total
  FROM builds
)
SELECT build_id, project_id, (position - 1) // 50 + 1 AS page, position,
       total > ((position - 1) // 50 + 1) * 50 AS has_next
FROM r
