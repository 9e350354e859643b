-- uses: refresh_marts
SELECT mart, coalesce(position, 0) AS position, title,
  count(position) OVER (PARTITION BY mart) AS row_count,
  label, company_name, year, month, value, item_count
FROM (VALUES
  ('avg_rating_by_industry', 'Avg Rating By Industry'),
  ('premium_sum_by_city_month', 'Premium Sum By City Month'),
  ('top_companies_by_rating_last_90_days', 'Top Companies By Rating Last 90 Days')
) titles(mart, title)
LEFT JOIN refresh_marts USING (mart)
QUALIFY coalesce(position, 0) <= 10
