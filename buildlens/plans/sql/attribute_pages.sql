-- Pages of 200 jobs per build and status group, by name.
WITH grouped AS (
  SELECT id, build_id, attr,
         CASE WHEN status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure') THEN 'failed'
              WHEN status = 'skipped_local' THEN 'skipped' ELSE status END AS status_group
  FROM build_attributes
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY build_id, status_group ORDER BY attr NULLS FIRST, id NULLS FIRST) AS position,
         count(*) OVER (PARTITION BY build_id, status_group) AS total
  FROM grouped
)
SELECT id, build_id, attr, status_group, (position - 1) // 200 + 1 AS page, position,
       total > ((position - 1) // 200 + 1) * 200 AS has_next
FROM placed
