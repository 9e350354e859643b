-- uses: avg_rating_by_industry, premium_sum_by_city_month, stream_top_companies
SELECT 'avg_rating_by_industry' AS mart,
  row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, industry) AS position,
  industry AS label, NULL::VARCHAR AS company_name, NULL::SMALLINT AS year, NULL::TINYINT AS month,
  avg_rating AS value, review_count AS item_count
FROM avg_rating_by_industry
UNION ALL
SELECT 'premium_sum_by_city_month',
  row_number() OVER (ORDER BY year, month, premium_sum DESC, city),
  city, NULL, year, month, premium_sum, policy_count
FROM premium_sum_by_city_month
UNION ALL
SELECT 'top_companies_by_rating_last_90_days', position,
  company_id, company_name, NULL, NULL, avg_rating_90d, review_count_90d
FROM stream_top_companies
