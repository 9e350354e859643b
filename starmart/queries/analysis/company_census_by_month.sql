-- uses: clean_companies
WITH month_ends AS (
  SELECT last_day(unnest(generate_series(
    date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH))) AS month_end
  FROM clean_companies
),
states AS (
  SELECT month_end, city, industry,
    min(created_at) OVER (PARTITION BY company_id) AS first_seen
  FROM month_ends
  JOIN clean_companies ON created_at::DATE <= month_end
  QUALIFY 1 = row_number() OVER (
    PARTITION BY month_end, company_id ORDER BY created_at DESC, seq DESC)
)
SELECT month_end, city, industry, count(*) AS company_count,
  count(*) FILTER (last_day(first_seen) = month_end) AS new_count
FROM states
GROUP BY month_end, city, industry
