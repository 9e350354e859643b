-- A correct build passes every check.
-- uses: gold_sizes
WITH planned(checks, table_name, column_names) AS (VALUES
  (['not_null', 'foreign_key'], 'fact_review', ['date_key', 'company_key', 'channel_key']),
  (['not_null', 'foreign_key'], 'fact_policy_premium', ['date_key', 'company_key', 'status_key']),
  (['not_null'], 'dim_company', ['valid_from']),
  (['unique'], 'dim_date', ['date_key']),
  (['unique'], 'dim_company', ['company_key']),
  (['unique'], 'dim_channel', ['channel_key', 'channel_name']),
  (['unique'], 'dim_policy_status', ['status_key', 'status']),
  (['unique_current', 'one_current', 'contiguous'], 'dim_company', ['company_id'])
)
SELECT check_name, table_name, unnest(column_names) AS column_name, row_count,
  0::BIGINT AS violations
FROM (SELECT unnest(checks) AS check_name, * FROM planned)
JOIN gold_sizes USING (table_name)
