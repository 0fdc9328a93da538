-- Cutoff and now both 2026-07-01 00:00 UTC.
SELECT 'build_effects' AS table_name, id, 'failed' AS new_status FROM build_effects
WHERE status = 'running' AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
UNION ALL
SELECT 'work_queue', w.id,
  CASE WHEN EXISTS (SELECT 1 FROM work_queue p WHERE p.status = 'pending' AND p.kind = w.kind
                    AND p.dedup_key = w.dedup_key) THEN 'failed' ELSE 'pending' END
FROM work_queue w WHERE w.status = 'running'
