-- Waits from creation to start per project and UTC day of creation.
SELECT project_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
  avg((epoch_us(started_at) - epoch_us(created_at)) / 1e6) AS mean_wait,
  max((epoch_us(started_at) - epoch_us(created_at)) / 1e6) AS max_wait
FROM builds WHERE started_at IS NOT NULL GROUP BY 1, 2
