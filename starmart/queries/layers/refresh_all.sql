-- uses: refresh_silver, gold_sizes, refresh_marts
SELECT 'bronze' AS layer, table_name, rows_in AS row_count FROM refresh_silver
UNION ALL SELECT 'silver', table_name, rows_out FROM refresh_silver
UNION ALL SELECT 'gold', table_name, row_count FROM gold_sizes
UNION ALL SELECT 'marts', 'avg_rating_by_industry', count(*) FROM avg_rating_by_industry
UNION ALL SELECT 'marts', 'premium_sum_by_city_month', count(*) FROM premium_sum_by_city_month
UNION ALL SELECT 'marts', 'top_companies_by_rating_last_90_days', count(*)
  FROM top_companies_by_rating_last_90_days
