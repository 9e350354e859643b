-- Company versions without backdating, from the 'whole' register and from its 'first' load.
-- uses: typed_companies
WITH observations AS (
  SELECT 'whole' AS register, * FROM typed_companies WHERE is_valid
  UNION ALL
  SELECT 'first', * FROM typed_companies WHERE is_valid AND landed_on < DATE '2025-05-01'
),
daily AS (
  FROM observations
  QUALIFY 1 = row_number() OVER (
    PARTITION BY register, company_id, created_at::DATE, name, city, industry
    ORDER BY created_at DESC, seq DESC)
),
changed AS (
  FROM daily
  QUALIFY [name, city, industry] IS DISTINCT FROM
    lag([name, city, industry]) OVER (PARTITION BY register, company_id ORDER BY created_at, seq)
)
SELECT
  register,
  row_number() OVER (PARTITION BY register ORDER BY company_id, created_at, seq) AS company_key,
  company_id,
  (row_number() OVER own)::INT AS version_no,
  name, city, industry,
  created_at::DATE AS observed_on,
  lead(created_at::DATE) OVER own - 1 AS valid_to,
  valid_to IS NULL AS is_current
FROM changed
WINDOW own AS (PARTITION BY register, company_id ORDER BY created_at, seq)
