-- Busy seconds and most jobs at once per system and hour. The peak is reached when a job starts.
WITH runs AS (
  SELECT system, epoch_us(started_at) AS s, epoch_us(finished_at) AS e
  FROM build_attributes WHERE finished_at > started_at
), touched AS (
  SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM runs
), parts AS (
  SELECT system, h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e FROM touched
), starts AS (
  SELECT a.system, a.h, a.s, count(*) AS jobs
  FROM (SELECT DISTINCT system, h, s FROM parts) a
  JOIN parts b ON a.system IS NOT DISTINCT FROM b.system AND a.h = b.h AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL
), peaks AS (
  SELECT system, h, max(jobs) AS peak FROM starts GROUP BY ALL
), busy AS (
  SELECT system, h, sum(e - s) / 1e6 AS busy_secs FROM parts GROUP BY ALL
)
SELECT b.system, to_timestamp(b.h * 3600) AS hour, b.busy_secs, p.peak
FROM busy b JOIN peaks p ON b.system IS NOT DISTINCT FROM p.system AND b.h = p.h
