-- Effect counts of builds whose effects have all finished.
SELECT e.build_id, coalesce(b.effects_commit_sha, b.commit_sha) AS commit_sha,
  count(*) FILTER (WHERE e.status = 'failed') AS failed,
  count(*) FILTER (WHERE e.status = 'succeeded') AS succeeded
FROM build_effects e JOIN builds b ON b.id = e.build_id
GROUP BY e.build_id, b.effects_commit_sha, b.commit_sha
HAVING NOT bool_or(e.status IN ('pending', 'running'))
