-- Pending items whose key has no running item, oldest first.
SELECT id, row_number() OVER (ORDER BY created_at, id) AS position FROM work_queue w
WHERE status = 'pending' AND NOT EXISTS (
  SELECT 1 FROM work_queue r WHERE r.status = 'running' AND r.dedup_key = w.dedup_key)
