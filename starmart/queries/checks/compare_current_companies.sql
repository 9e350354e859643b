-- uses: stream_current_companies
WITH archived AS (
  FROM archive_company
  WHERE company_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id
    ORDER BY valid_from DESC, company_key DESC, name DESC, city DESC, industry DESC)
)
SELECT company_id,
  CASE
    WHEN n.company_id IS NULL THEN 'only_old'
    WHEN o.company_id IS NULL THEN 'only_new'
    WHEN o.name = n.name AND o.city = n.city AND o.industry = n.industry THEN 'same'
    ELSE 'different'
  END AS verdict,
  o.name AS old_name, n.name AS new_name, o.city AS old_city, n.city AS new_city,
  o.industry AS old_industry, n.industry AS new_industry
FROM archived o
FULL JOIN stream_current_companies n USING (company_id)
