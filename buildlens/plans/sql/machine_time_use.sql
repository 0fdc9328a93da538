-- Machine time by the fate of its jobs; a run is compared with every earlier success.
WITH runs AS (
  SELECT a.id, a.attr, a.status, a.started_at, a.finished_at, b.project_id, b.tree_hash, b.status AS build_status,
         (epoch_us(a.finished_at) - epoch_us(a.started_at)) / 1e6 AS secs
  FROM build_attributes a JOIN builds b ON b.id = a.build_id
  WHERE a.finished_at > a.started_at
), judged AS (
  SELECT *, CASE
    WHEN status = 'cancelled' OR build_status = 'cancelled' THEN 'cancelled'
    WHEN EXISTS (SELECT 1 FROM runs e WHERE e.id <> r.id AND e.project_id = r.project_id AND e.tree_hash = r.tree_hash
                 AND e.attr = r.attr AND e.status = 'succeeded' AND e.finished_at <= r.started_at) THEN 'repeated'
    WHEN status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure') THEN 'failed'
    ELSE 'useful' END AS use
  FROM runs r
)
SELECT project_id, date_trunc('month', started_at)::DATE AS month,
  coalesce(sum(secs) FILTER (use = 'useful'), 0) AS useful_secs,
  coalesce(sum(secs) FILTER (use = 'failed'), 0) AS failed_secs,
  coalesce(sum(secs) FILTER (use = 'repeated'), 0) AS repeated_secs,
  coalesce(sum(secs) FILTER (use = 'cancelled'), 0) AS cancelled_secs
FROM judged GROUP BY ALL
