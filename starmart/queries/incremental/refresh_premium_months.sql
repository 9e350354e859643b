-- uses: premium_sum_by_city_month
WITH first_policies AS (
  FROM policy_deliveries
  WHERE load_no = 0
  QUALIFY seq = max(seq) OVER (PARTITION BY policy_id) AND is_valid
),
first_mart AS (
  SELECT city, year(start_date)::SMALLINT AS year, month(start_date)::TINYINT AS month,
    round(sum(premium_amount::DECIMAL(38, 6)), 2)::DOUBLE AS old_premium_sum,
    count(*) AS old_policy_count
  FROM first_policies
  JOIN register_versions USING (company_id)
  WHERE register = 'first' AND (version_no = 1 OR observed_on <= start_date::DATE)
    AND (is_current OR start_date::DATE <= valid_to)
  GROUP BY ALL
)
SELECT *,
  CASE
    WHEN old_policy_count IS NULL THEN 'added'
    WHEN policy_count IS NULL THEN 'removed'
    WHEN (old_premium_sum, old_policy_count) = (premium_sum, policy_count) THEN 'same'
    ELSE 'restated'
  END AS change
FROM first_mart
FULL JOIN premium_sum_by_city_month USING (city, year, month)
