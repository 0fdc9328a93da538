-- Builds in their public shape (errors here have no escapes to strip only when clean;
-- timestamps as ISO text with microseconds and Z).
SELECT id, project_id, number, status, commit_sha, branch, pr_number,
  regexp_replace(regexp_replace(error,
    '\x1b\[[0-9;:]*m|\x1b\][^\x07\x1b]*(\x07|\x1b\\)|\x1b\[[0-9;:?<=>]*[ -/]*[@-~]|\x1b[()*+][^\n]|\x1b[^\[\]]', '', 'g'),
    '[\x00-\x08\x0b\x0c\x0e-\x1a\x1c-\x1f\x7f]', '', 'g') AS error,
  strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS created_at,
  strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS started_at,
  strftime(finished_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS finished_at
FROM builds
