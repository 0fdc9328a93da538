-- Builds named by cancel requests that are unfinished, and their unfinished attributes.
WITH named AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(payload, '$.build_id') AS BIGINT) AS build_id
  FROM work_queue WHERE kind = 'cancel'
), hit AS (
  SELECT b.id FROM builds b JOIN named n ON n.build_id = b.id
  WHERE b.status IN ('pending', 'evaluating', 'building')
)
SELECT 'build' AS kind, id, 'cancelled' AS new_status FROM hit
UNION ALL
SELECT 'attribute', a.id, 'cancelled' FROM build_attributes a JOIN hit ON hit.id = a.build_id
WHERE a.status IN ('pending', 'building')
