-- Global rank of pending builds by id; evaluating and building carry no rank.
WITH ranks AS (
  SELECT id, row_number() OVER (ORDER BY id) AS position FROM builds WHERE status = 'pending'
)
SELECT b.id AS build_id, b.project_id, b.status, r.position
FROM builds b LEFT JOIN ranks r ON r.id = b.id
WHERE b.status IN ('pending', 'evaluating', 'building')
