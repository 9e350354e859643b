-- uses: dim_company, dim_policy_status
SELECT policy_id, date_key, company_key, status_key, premium_amount
FROM clean_policies
JOIN dim_date ON date = start_date::DATE
JOIN dim_policy_status USING (status)
JOIN dim_company USING (company_id)
WHERE date BETWEEN valid_from AND coalesce(valid_to, date)
