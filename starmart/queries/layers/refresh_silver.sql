-- uses: clean_reviews, clean_policies
SELECT 'companies' AS table_name, (SELECT count(*) FROM company_feed) AS rows_in,
  count(*) AS rows_out, count(DISTINCT company_id) AS company_count,
  min(created_at) AS first_time, max(created_at) AS last_time, NULL::DOUBLE AS measure_sum
FROM clean_companies
UNION ALL
SELECT 'reviews', (SELECT count(*) FROM review_feed), count(*), count(DISTINCT company_id),
  min(review_date), max(review_date), coalesce(sum(rating), 0)::DOUBLE
FROM clean_reviews
UNION ALL
SELECT 'policies', (SELECT count(*) FROM policy_feed), count(*), count(DISTINCT company_id),
  min(start_date), max(start_date), coalesce(sum(premium_amount), 0)
FROM clean_policies
