-- uses: clean_companies
SELECT company_id, name, industry, city,
  min(created_at) OVER (PARTITION BY company_id) AS first_seen, created_at AS last_seen, seq
FROM clean_companies
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC, seq DESC) = 1
