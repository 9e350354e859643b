-- uses: fact_review, fact_policy_premium
WITH counts(check_name, source_count, row_count) AS (
  SELECT 'fact_review', count(DISTINCT event_id), (SELECT count(*) FROM fact_review)
  FROM review_deliveries
  UNION ALL
  SELECT 'fact_policy_premium', count(DISTINCT policy_id),
    (SELECT count(*) FROM fact_policy_premium)
  FROM policy_deliveries
  UNION ALL
  SELECT 'dim_company', count(DISTINCT company_id), (SELECT count(*) FROM dim_company)
  FROM typed_companies WHERE good_id
  UNION ALL
  SELECT 'current_companies', count(DISTINCT company_id),
    (SELECT count(*) FROM dim_company WHERE is_current)
  FROM typed_companies WHERE good_id
)
SELECT *,
  CASE check_name
    WHEN 'fact_review' THEN row_count BETWEEN source_count * 0.98 AND source_count * 1.005
    WHEN 'fact_policy_premium' THEN row_count BETWEEN source_count * 0.96 AND source_count * 1.01
    WHEN 'dim_company' THEN row_count > source_count
    ELSE row_count = source_count
  END AS passed
FROM counts
