-- Finished effect runs and failure rate per project and effect name.
SELECT b.project_id, e.name, count(*) AS runs,
  count(*) FILTER (WHERE e.status = 'failed') AS failed,
  count(*) FILTER (WHERE e.status = 'failed')::DOUBLE / count(*) AS failure_rate
FROM build_effects e JOIN builds b ON b.id = e.build_id
WHERE e.status IN ('succeeded', 'failed') GROUP BY 1, 2
