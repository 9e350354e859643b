-- uses: premium_sum_by_city_month
WITH mart AS (
  SELECT city, make_date(year, month, 1) AS month_start, premium_sum AS total
  FROM premium_sum_by_city_month
),
grid AS (
  SELECT city, unnest((
    SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM mart
  ))::DATE AS month_start
  FROM (SELECT DISTINCT city FROM mart)
)
SELECT city, month_start, coalesce(total, 0) AS premium_sum,
  lag(premium_sum) OVER (PARTITION BY city ORDER BY month_start) AS previous_sum,
  premium_sum / nullif(previous_sum, 0) AS growth_factor,
  sum(premium_sum) OVER (PARTITION BY city, year(month_start) ORDER BY month_start) AS year_to_date
FROM grid
LEFT JOIN mart USING (city, month_start)
