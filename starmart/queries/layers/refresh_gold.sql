-- uses: gold_sizes
WITH key_columns(table_name, column_name, key_values) AS (
  SELECT 'dim_date', 'date_key', list(date_key) FROM dim_date
  UNION ALL SELECT 'dim_company', 'company_key', list(company_key) FROM dim_company
  UNION ALL SELECT 'dim_channel', 'channel_key', list(channel_key) FROM dim_channel
  UNION ALL SELECT 'dim_policy_status', 'status_key', list(status_key) FROM dim_policy_status
  UNION ALL SELECT 'fact_review', 'review_key', list(review_key) FROM fact_review
  UNION ALL SELECT 'fact_review', 'date_key', list(date_key) FROM fact_review
  UNION ALL SELECT 'fact_review', 'company_key', list(company_key) FROM fact_review
  UNION ALL SELECT 'fact_review', 'channel_key', list(channel_key) FROM fact_review
  UNION ALL SELECT 'fact_policy_premium', 'date_key', list(date_key) FROM fact_policy_premium
  UNION ALL SELECT 'fact_policy_premium', 'company_key', list(company_key) FROM fact_policy_premium
  UNION ALL SELECT 'fact_policy_premium', 'status_key', list(status_key) FROM fact_policy_premium
)
SELECT table_name, column_name, row_count,
  coalesce(list_unique(key_values), 0)::BIGINT AS distinct_keys,
  coalesce(list_sum(key_values), 0)::DECIMAL(38, 0) AS key_sum
FROM key_columns
JOIN gold_sizes USING (table_name)
