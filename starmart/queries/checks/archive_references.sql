-- Per foreign key of the archive: the fact's rows, its nulls and the keys that lead nowhere.
WITH sides(table_name, column_name, used, defined) AS (
  SELECT 'archive_review', 'date_key', list(date_key),
    (SELECT list(date_key) FROM archive_date) FROM archive_review
  UNION ALL SELECT 'archive_review', 'company_key', list(company_key),
    (SELECT list(company_key) FROM archive_company) FROM archive_review
  UNION ALL SELECT 'archive_review', 'channel_key', list(channel_key),
    (SELECT list(channel_key) FROM archive_channel) FROM archive_review
  UNION ALL SELECT 'archive_premium', 'date_key', list(date_key),
    (SELECT list(date_key) FROM archive_date) FROM archive_premium
  UNION ALL SELECT 'archive_premium', 'company_key', list(company_key),
    (SELECT list(company_key) FROM archive_company) FROM archive_premium
  UNION ALL SELECT 'archive_premium', 'status_key', list(status_key),
    (SELECT list(status_key) FROM archive_status) FROM archive_premium
),
dangling AS (
  SELECT table_name, column_name, count(DISTINCT k) AS missing_keys, count(k) AS orphan_rows
  FROM (SELECT table_name, column_name, unnest(used) AS k FROM sides)
  ANTI JOIN (SELECT column_name, unnest(defined) AS k FROM sides) USING (column_name, k)
  GROUP BY ALL
)
SELECT table_name, column_name,
  coalesce(len(used), 0) AS row_count,
  coalesce(len(used) - list_count(used), 0) AS null_rows,
  coalesce(missing_keys, 0) AS missing_keys,
  coalesce(orphan_rows, 0) AS orphan_rows
FROM sides
LEFT JOIN dangling USING (table_name, column_name)
