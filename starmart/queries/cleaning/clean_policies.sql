-- uses: policy_deliveries
SELECT policy_id, company_id, premium_amount, start_date, status
FROM policy_deliveries
WHERE is_last AND is_valid
