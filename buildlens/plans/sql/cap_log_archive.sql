-- Per log, the 64 MiB cap: head of limit // 2 bytes plus the longest run of whole final
-- chunks fitting in the rest.
WITH c AS (
  SELECT DISTINCT build_id, attr, seq, octet_length(data)::BIGINT AS size FROM log_chunks
), l AS (
  SELECT *, coalesce(sum(size) OVER (PARTITION BY build_id, attr ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start,
         sum(size) OVER (PARTITION BY build_id, attr ORDER BY seq
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS suffix,
         sum(size) OVER (PARTITION BY build_id, attr) AS total
  FROM c
), p AS (
  SELECT *, total > 67108864 AS truncated,
         total > 67108864 AND start >= 33554432 AND suffix <= 67108864 - 33554432 AS tail
  FROM l
), s AS (
  SELECT build_id, attr, any_value(total) AS total_bytes, bool_or(truncated) AS truncated,
         count(*) FILTER (WHERE tail) AS tail_chunks,
         coalesce(sum(size) FILTER (WHERE tail), 0) AS tail_bytes
  FROM p GROUP BY 1, 2
)
SELECT build_id, attr, total_bytes::BIGINT AS total_bytes,
  (CASE WHEN truncated THEN 33554432 + tail_bytes ELSE total_bytes END)::BIGINT AS kept_bytes,
  (CASE WHEN truncated THEN total_bytes - 33554432 - tail_bytes ELSE 0 END)::BIGINT AS dropped_bytes,
  tail_chunks::BIGINT AS tail_chunks, truncated
FROM s
