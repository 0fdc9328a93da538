-- Fleet-wide gauges as (metric, label, value).
SELECT 'builds_by_status' AS metric, status AS label, count(*)::DOUBLE AS value FROM builds GROUP BY status
UNION ALL
SELECT 'attributes_by_status', status, count(*)::DOUBLE FROM build_attributes GROUP BY status
UNION ALL
SELECT 'unfinished_builds', '', count(*) FILTER (WHERE status IN ('pending', 'evaluating', 'building'))::DOUBLE FROM builds
UNION ALL
SELECT 'duration_seconds_sum', '', coalesce(sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6), 0)::DOUBLE FROM builds
UNION ALL
SELECT 'duration_count', '', count(*) FILTER (WHERE started_at IS NOT NULL AND finished_at IS NOT NULL)::DOUBLE FROM builds
UNION ALL
SELECT 'projects_enabled', '', count(*) FILTER (WHERE enabled)::DOUBLE FROM projects
UNION ALL
SELECT 'projects_total', '', count(*)::DOUBLE FROM projects
