WITH edges AS (
  SELECT company_id, valid_from AS edge FROM archive_company
  UNION SELECT company_id, valid_to + 1 FROM archive_company
),
winners AS (
  SELECT company_id, edge, struct_pack(archive_key := company_key, name, city, industry) AS state
  FROM edges
  JOIN archive_company USING (company_id)
  WHERE edge BETWEEN valid_from AND coalesce(valid_to, edge)
  QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, edge
    ORDER BY valid_from DESC, company_key DESC, name DESC, city DESC, industry DESC)
),
changed AS (
  FROM winners
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_id ORDER BY edge)
)
SELECT row_number() OVER (ORDER BY company_id, edge) AS company_key,
  company_id, state.*, edge AS valid_from,
  lead(edge) OVER (PARTITION BY company_id ORDER BY edge) - 1 AS valid_to,
  valid_to IS NULL AS is_current
FROM changed
