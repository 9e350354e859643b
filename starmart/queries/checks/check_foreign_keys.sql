-- uses: archive_references
SELECT table_name, column_name, missing_keys AS violations, orphan_rows, missing_keys = 0 AS passed
FROM archive_references
