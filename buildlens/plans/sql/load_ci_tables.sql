-- Rows read and rows breaking a required column or a declared key, per stored table.
WITH p AS (SELECT *, count(*) OVER (PARTITION BY id) AS k1 FROM projects),
b AS (SELECT *, count(*) OVER (PARTITION BY id) AS k1 FROM builds),
a AS (SELECT *, count(*) OVER (PARTITION BY id) AS k1, count(*) OVER (PARTITION BY build_id, attr) AS k2 FROM build_attributes),
e AS (SELECT *, count(*) OVER (PARTITION BY id) AS k1, count(*) OVER (PARTITION BY build_id, name) AS k2 FROM build_effects),
s AS (SELECT *, count(*) OVER (PARTITION BY project_id, schedule_name, effect) AS k1 FROM scheduled_effects),
f AS (SELECT *, count(*) OVER (PARTITION BY project_id, derivation) AS k1 FROM failed_builds),
w AS (SELECT *, count(*) OVER (PARTITION BY id) AS k1 FROM work_queue)
SELECT 'projects' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE k1 > 1 OR id IS NULL OR forge IS NULL
  OR forge_repo_id IS NULL OR owner IS NULL OR name IS NULL OR default_branch IS NULL OR url IS NULL OR private IS NULL
  OR enabled IS NULL OR next_build_number IS NULL OR created_at IS NULL OR updated_at IS NULL) AS rows_invalid FROM p
UNION ALL SELECT 'builds', count(*), count(*) FILTER (WHERE k1 > 1 OR id IS NULL OR project_id IS NULL OR number IS NULL
  OR commit_sha IS NULL OR branch IS NULL OR status IS NULL OR status_generation IS NULL OR effects_started IS NULL
  OR created_at IS NULL OR eval_completed IS NULL) FROM b
UNION ALL SELECT 'build_attributes', count(*), count(*) FILTER (WHERE k1 > 1 OR k2 > 1 OR id IS NULL OR build_id IS NULL
  OR attr IS NULL OR status IS NULL OR cached IS NULL) FROM a
UNION ALL SELECT 'build_effects', count(*), count(*) FILTER (WHERE k1 > 1 OR k2 > 1 OR id IS NULL OR build_id IS NULL
  OR name IS NULL OR status IS NULL OR log_size IS NULL OR log_truncated IS NULL OR started_at IS NULL) FROM e
UNION ALL SELECT 'scheduled_effects', count(*), count(*) FILTER (WHERE k1 > 1 OR project_id IS NULL
  OR schedule_name IS NULL OR effect IS NULL OR when_spec IS NULL) FROM s
UNION ALL SELECT 'failed_builds', count(*), count(*) FILTER (WHERE k1 > 1 OR project_id IS NULL OR derivation IS NULL
  OR timestamp IS NULL OR url IS NULL) FROM f
UNION ALL SELECT 'work_queue', count(*), count(*) FILTER (WHERE k1 > 1 OR id IS NULL OR kind IS NULL
  OR dedup_key IS NULL OR payload IS NULL OR status IS NULL OR created_at IS NULL) FROM w
