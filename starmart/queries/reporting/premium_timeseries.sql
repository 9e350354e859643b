-- uses: premium_sum_by_city_month
SELECT row_number() OVER (ORDER BY year, month, city) AS position, city,
  make_date(year, month, 1) AS month_start, year, month, premium_sum, policy_count
FROM premium_sum_by_city_month
WHERE city IN (
  SELECT DISTINCT city FROM premium_sum_by_city_month WHERE city <> '' ORDER BY city LIMIT 5)
