-- Attribute counts per status for each build (no name filter).
SELECT build_id, count(*) AS total,
  count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'building') AS building,
  count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
  count(*) FILTER (WHERE status = 'skipped_local') AS skipped_local,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure')) AS failed,
  count(*) - count(*) FILTER (WHERE status = 'pending') - count(*) FILTER (WHERE status = 'building') AS done
FROM build_attributes GROUP BY build_id
