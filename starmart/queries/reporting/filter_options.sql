-- uses: avg_rating_by_industry, premium_sum_by_city_month, top_companies_by_rating_last_90_days
WITH choices AS (
  SELECT 'industry' AS filter_name, industry AS value FROM avg_rating_by_industry
  UNION SELECT 'city', city FROM premium_sum_by_city_month
)
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY value) AS position, value,
  filter_name = 'industry' OR position <= 5 AS selected, NULL::BIGINT AS max_value
FROM choices
WHERE value <> ''
UNION ALL
SELECT 'min_reviews', 1, '10', true, max(review_count_90d) FROM top_companies_by_rating_last_90_days
