-- Expired at now = 2026-07-01 00:00 UTC with 90 days.
SELECT 'build' AS kind, id FROM builds
WHERE status IN ('succeeded', 'failed', 'cancelled')
  AND finished_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
UNION ALL
SELECT 'work_item', id FROM work_queue
WHERE status IN ('done', 'failed') AND finished_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
