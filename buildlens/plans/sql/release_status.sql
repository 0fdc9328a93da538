-- Live commit per project and deploy step, with the commits that wait behind it.
WITH RECURSIVE deploys AS (
  SELECT b.project_id, e.name AS effect, e.status, e.finished_at, e.id,
         coalesce(b.effects_commit_sha, b.commit_sha) AS sha
  FROM build_effects e JOIN builds b ON b.id = e.build_id JOIN projects p ON p.id = b.project_id
  WHERE e.finished_at IS NOT NULL
), live AS (
  SELECT * FROM deploys WHERE status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY project_id, effect ORDER BY finished_at DESC, id DESC) = 1
), heads AS (
  SELECT b.project_id, b.commit_sha AS head_sha
  FROM builds b JOIN projects p ON p.id = b.project_id AND b.branch = p.default_branch
  WHERE b.pr_number IS NULL
  QUALIFY row_number() OVER (PARTITION BY b.project_id ORDER BY b.number DESC, b.id DESC) = 1
), starts AS (
  SELECT project_id, sha FROM live UNION SELECT project_id, head_sha FROM heads
), reach AS (
  SELECT project_id, sha AS start, sha FROM starts
  UNION
  SELECT r.project_id, r.start, c.parent_sha
  FROM reach r JOIN commit_edges c ON c.project_id = r.project_id AND c.sha = r.sha
)
SELECT l.project_id, l.effect, l.sha AS live_sha, l.finished_at AS live_since,
  (SELECT count(*) FROM deploys d WHERE d.project_id = l.project_id AND d.effect = l.effect
     AND d.status = 'failed' AND (d.finished_at, d.id) > (l.finished_at, l.id)) AS failed_since,
  h.head_sha,
  CASE WHEN h.head_sha IS NOT NULL THEN (
    SELECT count(*) FROM reach r WHERE r.project_id = l.project_id AND r.start = h.head_sha
      AND NOT EXISTS (SELECT 1 FROM reach k WHERE k.project_id = l.project_id AND k.start = l.sha AND k.sha = r.sha)
  ) END AS waiting
FROM live l LEFT JOIN heads h ON h.project_id = l.project_id
