-- Per project, the ten jobs with the highest median build time over their last 50
-- successful runs.
WITH s AS (
  SELECT b.project_id, a.attr, a.id, a.finished_at,
         epoch_us(a.finished_at) - epoch_us(a.started_at) AS micros
  FROM build_attributes a JOIN builds b ON b.id = a.build_id
  WHERE a.status = 'succeeded' AND a.started_at IS NOT NULL AND a.finished_at IS NOT NULL
    AND a.finished_at >= a.started_at
), last AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, attr ORDER BY finished_at DESC, id DESC) AS rn
  FROM s
), m AS (
  SELECT project_id, attr, count(*) AS runs,
         quantile_cont(micros, 0.5) / 1000000.0 AS median_secs, max(micros) / 1000000.0 AS max_secs
  FROM last WHERE rn <= 50 GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY median_secs DESC, attr) AS rank FROM m
)
SELECT project_id, attr, CAST(rank AS INTEGER) AS rank, runs, median_secs, max_secs
FROM r WHERE rank <= 10
