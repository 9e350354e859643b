-- uses: typed_companies
SELECT max(seq) AS seq, company_id, name, industry, city, created_at
FROM typed_companies
WHERE is_valid
GROUP BY ALL
