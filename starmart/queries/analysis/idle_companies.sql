-- uses: clean_reviews, clean_policies
FROM (
  SELECT company_id,
    company_id NOT IN (SELECT company_id FROM clean_reviews) AS no_reviews,
    company_id NOT IN (SELECT company_id FROM clean_policies) AS no_policies,
    min(created_at) AS first_seen
  FROM clean_companies
  GROUP BY company_id
)
WHERE no_reviews OR no_policies
