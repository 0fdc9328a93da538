-- Verdict per build at now = 2026-07-01 00:00 UTC.
WITH f AS (
  SELECT build_id,
    bool_or(status IN ('pending', 'building')) AS open,
    bool_or(status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure')) AS failed,
    bool_or(status = 'cancelled') AS cancelled
  FROM build_attributes GROUP BY build_id
)
SELECT b.id AS build_id, NOT coalesce(f.open, false) AS settled,
  CASE WHEN coalesce(f.open, false) THEN b.status
       WHEN coalesce(f.failed, false) THEN 'failed'
       WHEN coalesce(f.cancelled, false) THEN 'cancelled'
       ELSE 'succeeded' END AS new_status,
  b.status_generation + CASE WHEN coalesce(f.open, false) THEN 0 ELSE 1 END AS new_generation,
  coalesce(b.finished_at, CASE WHEN coalesce(f.open, false) THEN NULL
                               ELSE TIMESTAMPTZ '2026-07-01 00:00:00+00' END) AS new_finished_at
FROM builds b LEFT JOIN f ON f.build_id = b.id
