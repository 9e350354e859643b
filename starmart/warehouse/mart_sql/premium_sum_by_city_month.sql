-- Premium total and policy count per start month and city, as the city stood on the start day.
-- The money functions add amounts as exact decimals, so that row order can't move a cent.
WITH amounts AS (
  SELECT
    company_key, month_key, money_unit(premium_amount) AS unit, money_units(premium_amount) AS units
  FROM fact_policy_premium
),
per_version AS (
  SELECT company_key, month_key, unit, sum(units) AS units, count(*) AS policies
  FROM amounts
  GROUP BY company_key, month_key, unit
),
per_unit AS (
  SELECT city, month_key, unit, sum(units) AS units, sum(policies) AS policies
  FROM per_version
  JOIN dim_company USING (company_key)
  GROUP BY city, month_key, unit
),
per_month AS (
  SELECT city, month_key, collect_list(struct(unit, units)) AS parts, sum(policies) AS policy_count
  FROM per_unit
  GROUP BY city, month_key
)
SELECT
  city,
  smallint(month_key div 100) AS year,
  tinyint(month_key % 100) AS month,
  money_total(parts) AS premium_sum,
  policy_count
FROM per_month
ORDER BY year, month, premium_sum DESC, city
