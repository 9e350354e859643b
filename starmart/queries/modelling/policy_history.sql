-- uses: policy_deliveries
WITH daily AS (
  SELECT policy_id, landed_on, status, premium_amount, max(seq) AS seq
  FROM policy_deliveries
  WHERE is_valid
  GROUP BY ALL
),
changed AS (
  FROM daily
  QUALIFY (status, premium_amount) IS DISTINCT FROM
    lag((status, premium_amount)) OVER (PARTITION BY policy_id ORDER BY landed_on, seq)
)
SELECT policy_id, (row_number() OVER own)::INT AS version_no, status, premium_amount,
  landed_on AS valid_from, lead(landed_on) OVER own - 1 AS valid_to, valid_to IS NULL AS is_current
FROM changed
WINDOW own AS (PARTITION BY policy_id ORDER BY landed_on, seq)
