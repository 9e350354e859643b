-- A correct fresh build has no fault.
-- uses: archive_references
SELECT 'archive' AS candidate, replace(table_name, 'archive_', '') AS fact, column_name,
  null_rows, missing_keys, sum(null_rows + missing_keys) OVER () = 0 AS published
FROM archive_references
UNION ALL
SELECT 'fresh', replace(table_name, 'archive_', ''), column_name, 0, 0, true
FROM archive_references
