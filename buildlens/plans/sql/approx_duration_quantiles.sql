-- Exact-rank quantiles (rank ceil(q * n)) of succeeded durations per project.
WITH d AS (
  SELECT project_id, list((epoch_us(finished_at) - epoch_us(started_at)) / 1e6 ORDER BY
         (epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS v
  FROM builds
  WHERE status = 'succeeded' AND started_at IS NOT NULL AND finished_at IS NOT NULL
  GROUP BY project_id
)
SELECT project_id, len(v)::BIGINT AS n,
  v[greatest(1, ceil(0.5 * len(v)))::INTEGER] AS p50,
  v[greatest(1, ceil(0.9 * len(v)))::INTEGER] AS p90,
  v[greatest(1, ceil(0.99 * len(v)))::INTEGER] AS p99
FROM d
