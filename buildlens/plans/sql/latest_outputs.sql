-- Latest out path per project/branch/attribute (default branch only), and per project/attribute.
WITH r AS (
  SELECT b.project_id, b.branch, a.attr, a.outputs['out'] AS out_path, b.id AS build_id, b.number
  FROM build_attributes a JOIN builds b ON b.id = a.build_id JOIN projects p ON p.id = b.project_id
  WHERE b.pr_number IS NULL AND b.branch = p.default_branch
    AND a.status IN ('succeeded', 'skipped_local')
    AND a.outputs['out'] IS NOT NULL AND a.outputs['out'] <> ''
)
SELECT project_id, branch, attr, arg_max(out_path, number) AS out_path, arg_max(build_id, number) AS build_id
FROM r GROUP BY 1, 2, 3
UNION ALL
SELECT project_id, NULL, attr, arg_max(out_path, number), arg_max(build_id, number)
FROM r GROUP BY 1, 3
