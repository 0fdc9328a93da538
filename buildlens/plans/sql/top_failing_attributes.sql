-- Ten most failing attributes per project.
WITH c AS (
  SELECT b.project_id, a.attr, count(*) AS failures
  FROM build_attributes a JOIN builds b ON b.id = a.build_id
  WHERE a.status IN ('failed', 'failed_eval', 'dependency_failed', 'cached_failure')
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY failures DESC, attr) AS rank FROM c
)
SELECT project_id, attr, CAST(rank AS INTEGER) AS rank, failures FROM r WHERE rank <= 10
