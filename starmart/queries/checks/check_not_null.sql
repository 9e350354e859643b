-- uses: archive_references
SELECT *, violations = 0 AS passed
FROM (
  SELECT table_name, column_name, row_count, null_rows AS violations FROM archive_references
  UNION ALL
  SELECT 'archive_company', 'valid_from', count(*), count(*) - count(valid_from)
  FROM archive_company
)
