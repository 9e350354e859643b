SELECT company_id, (row_number() OVER own)::INT AS position, company_key, valid_to,
  lead(valid_from) OVER own AS next_valid_from,
  (next_valid_from - valid_to)::INT AS day_gap,
  CASE WHEN day_gap > 1 THEN 'gap' WHEN day_gap < 1 THEN 'overlap' ELSE 'undated' END AS kind
FROM archive_company
WHERE company_id IS NOT NULL
WINDOW own AS (PARTITION BY company_id ORDER BY valid_from, company_key, valid_to)
QUALIFY position < count(*) OVER (PARTITION BY company_id) AND day_gap IS DISTINCT FROM 1
