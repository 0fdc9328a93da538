-- Last 50 results of each attribute within its project.
WITH j AS (
  SELECT b.project_id, a.attr, a.build_id, b.number, b.branch, b.commit_sha, a.status,
         row_number() OVER (PARTITION BY b.project_id, a.attr ORDER BY b.number DESC) AS rank
  FROM build_attributes a JOIN builds b ON b.id = a.build_id
)
SELECT project_id, attr, CAST(rank AS INTEGER) AS rank, build_id, number, branch, commit_sha, status
FROM j WHERE rank <= 50
