-- No filters: every build, positioned by id descending.
SELECT id AS build_id, row_number() OVER (ORDER BY id DESC) AS position FROM builds
