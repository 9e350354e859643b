-- uses: wide_policies
SELECT grouping(industry, status, year)::INT AS level, industry, status, year,
  count(*) AS policy_count, count(DISTINCT company_id) AS company_count,
  sum(premium_amount) AS premium_sum
FROM wide_policies
GROUP BY CUBE (industry, status, year)
HAVING policy_count > 0
