-- uses: premium_growth_by_city
WITH fits AS (
  SELECT city, count(*) AS n, max(month_start) AS last_month,
    if(n = 1, 0, regr_slope(premium_sum, x)) AS slope,
    if(n = 1, avg(premium_sum), regr_intercept(premium_sum, x)) AS intercept
  FROM (SELECT *, dense_rank() OVER (ORDER BY month_start) AS x FROM premium_growth_by_city)
  GROUP BY city
)
SELECT city, horizon, (last_month + to_months(horizon))::DATE AS month_start,
  greatest(intercept + slope * (n + horizon), 0) AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM fits)
