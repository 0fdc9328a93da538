-- Per project and UTC day of creation.
SELECT project_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total,
  count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS mean_secs,
  max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_secs
FROM builds GROUP BY 1, 2
