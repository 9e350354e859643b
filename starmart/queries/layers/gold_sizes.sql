-- The number of rows of each gold table.
-- uses: fact_review, fact_policy_premium
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_company', count(*) FROM dim_company
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_policy_status', count(*) FROM dim_policy_status
UNION ALL SELECT 'fact_review', count(*) FROM fact_review
UNION ALL SELECT 'fact_policy_premium', count(*) FROM fact_policy_premium
