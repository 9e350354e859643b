-- uses: clean_reviews, clean_policies
WITH rated AS (
  SELECT company_id, date_trunc('month', review_date)::DATE AS month_start,
    count(*) AS reviews, avg(rating) AS avg_rating
  FROM clean_reviews
  GROUP BY ALL
),
insured AS (
  SELECT company_id, date_trunc('month', start_date)::DATE AS month_start, count(*) AS policies,
    sum(premium_amount) AS premiums, sum(premium_amount) FILTER (status = 'active') AS active
  FROM clean_policies
  GROUP BY ALL
)
SELECT company_id, month_start, coalesce(reviews, 0) AS review_count, avg_rating,
  coalesce(policies, 0) AS policy_count, coalesce(premiums, 0) AS premium_sum,
  coalesce(active, 0) AS active_premium
FROM rated
FULL JOIN insured USING (company_id, month_start)
