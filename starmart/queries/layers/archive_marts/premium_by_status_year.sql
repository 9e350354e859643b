-- Archived premiums per status and calendar year. Facts are totalled per pair of keys first, so
-- a repeated dimension key multiplies a few subtotals rather than the fact rows behind them.
WITH amounts AS (
  SELECT
    status_key, date_key, money_unit(premium_amount) AS unit, money_units(premium_amount) AS units
  FROM archive_premium
),
per_keys AS (
  SELECT status_key, date_key, unit, sum(units) AS units, count(*) AS policies
  FROM amounts
  GROUP BY status_key, date_key, unit
),
per_unit AS (
  SELECT status, year(calendar_date) AS year, unit, sum(units) AS units, sum(policies) AS policies
  FROM per_keys
  JOIN archive_status USING (status_key)
  JOIN archive_date USING (date_key)
  GROUP BY status, year(calendar_date), unit
),
per_year AS (
  SELECT status, year, collect_list(struct(unit, units)) AS parts, sum(policies) AS policy_count
  FROM per_unit
  GROUP BY status, year
)
SELECT status, year, money_total(parts) AS premium_sum, policy_count
FROM per_year
ORDER BY status, year;
