-- uses: typed_records
WITH delays AS (
  SELECT feed, landed_on, landed_on - utc_time::DATE AS delay FROM typed_records
  UNION ALL SELECT 'company_feed', landed_on, landed_on - created_at::DATE FROM typed_companies
),
ranked AS (
  SELECT feed, date_trunc('month', landed_on)::DATE AS landed_month, delay,
    count(delay) OVER (PARTITION BY feed, landed_month ORDER BY delay) AS at_or_below,
    count(delay) OVER (PARTITION BY feed, landed_month) AS dated
  FROM delays
)
SELECT feed, landed_month, count(*) AS row_count, count(*) - count(delay) AS undated_count,
  (min(delay) FILTER (at_or_below * 100 >= dated * 50))::INT AS median_delay,
  (min(delay) FILTER (at_or_below * 100 >= dated * 95))::INT AS p95_delay,
  max(delay)::INT AS max_delay
FROM ranked
GROUP BY feed, landed_month
