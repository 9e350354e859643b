WITH checked(table_name, column_name, cells) AS (
  SELECT 'archive_company', 'company_key', list(company_key::VARCHAR) FROM archive_company
  UNION ALL SELECT 'archive_company', 'company_id', list(company_id) FROM archive_company
    WHERE is_current
  UNION ALL SELECT 'archive_date', 'date_key', list(date_key::VARCHAR) FROM archive_date
  UNION ALL SELECT 'archive_channel', 'channel_key', list(channel_key::VARCHAR) FROM archive_channel
  UNION ALL SELECT 'archive_channel', 'channel_name', list(channel_name) FROM archive_channel
  UNION ALL SELECT 'archive_status', 'status_key', list(status_key::VARCHAR) FROM archive_status
  UNION ALL SELECT 'archive_status', 'status', list(status) FROM archive_status
  UNION ALL SELECT 'archive_review', 'review_key', list(review_key::VARCHAR) FROM archive_review
  UNION ALL SELECT 'archive_review', 'event_id', list(event_id) FROM archive_review
  UNION ALL SELECT 'archive_premium', 'policy_id', list(policy_id) FROM archive_premium
),
repeats AS (
  SELECT table_name, column_name, cell, count(*) AS copies
  FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM checked)
  GROUP BY ALL
  HAVING copies > 1
)
SELECT table_name, column_name, count(copies) AS violations,
  coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows, count(copies) = 0 AS passed
FROM checked
LEFT JOIN repeats USING (table_name, column_name)
GROUP BY table_name, column_name
