-- Each policy with the attributes of its dimensions.
-- uses: fact_policy_premium
SELECT policy_id, premium_amount, year, month, company_id, city, industry, status
FROM fact_policy_premium
JOIN dim_date USING (date_key)
JOIN dim_company USING (company_key)
JOIN dim_policy_status USING (status_key)
