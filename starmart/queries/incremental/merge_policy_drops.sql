-- The table is rebuilt in full as of each load, and successive tables are compared.
-- uses: policy_deliveries
WITH rebuilt AS (
  SELECT as_of, policy_id, struct_pack(company_id, premium_amount, start_date, status) AS content
  FROM (SELECT *, unnest(range(load_no, 3)) AS as_of FROM policy_deliveries)
  QUALIFY seq = max(seq) OVER (PARTITION BY as_of, policy_id) AND is_valid
)
SELECT as_of::INT AS load_no, policy_id,
  CASE WHEN was IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END
    AS action,
  unnest(coalesce(content, was))
FROM (SELECT as_of + 1 AS as_of, policy_id, content AS was FROM rebuilt)
FULL JOIN rebuilt USING (as_of, policy_id)
WHERE as_of IN (1, 2) AND was IS DISTINCT FROM content
