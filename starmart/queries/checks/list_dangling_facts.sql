WITH used AS (
  SELECT 'archive_review' AS table_name, event_id AS record_id, column_name, missing_key
  FROM archive_review UNPIVOT (missing_key FOR column_name IN (date_key, company_key, channel_key))
  UNION ALL
  SELECT 'archive_premium', policy_id, column_name, missing_key
  FROM archive_premium UNPIVOT (missing_key FOR column_name IN (date_key, company_key, status_key))
),
defined(column_name, missing_key) AS (
  SELECT 'date_key', date_key FROM archive_date
  UNION ALL SELECT 'company_key', company_key FROM archive_company
  UNION ALL SELECT 'channel_key', channel_key FROM archive_channel
  UNION ALL SELECT 'status_key', status_key FROM archive_status
)
SELECT table_name, record_id, column_name, missing_key, count(*) AS row_count
FROM used
ANTI JOIN defined USING (column_name, missing_key)
GROUP BY ALL
