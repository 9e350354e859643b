-- uses: premium_timeseries
SELECT month_start,
  sum(premium_sum) FILTER (slot = 1) AS city_1,
  sum(premium_sum) FILTER (slot = 2) AS city_2,
  sum(premium_sum) FILTER (slot = 3) AS city_3,
  sum(premium_sum) FILTER (slot = 4) AS city_4,
  sum(premium_sum) FILTER (slot = 5) AS city_5
FROM (SELECT *, dense_rank() OVER (ORDER BY city) AS slot FROM premium_timeseries)
GROUP BY month_start
