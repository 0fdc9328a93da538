-- Attributes that failed and succeeded on the same commit of a project.
SELECT b.project_id, b.commit_sha, a.attr,
  count(*) FILTER (WHERE a.status = 'failed') AS failures,
  count(*) FILTER (WHERE a.status = 'succeeded') AS successes
FROM build_attributes a JOIN builds b ON b.id = a.build_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE a.status = 'failed') > 0 AND count(*) FILTER (WHERE a.status = 'succeeded') > 0
