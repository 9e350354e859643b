-- uses: register_versions
SELECT o.company_key AS old_key, n.company_key AS new_key, company_id, observed_on
FROM (FROM register_versions WHERE register = 'first') o
LEFT JOIN (FROM register_versions WHERE register = 'whole') n
  USING (company_id, name, city, industry, observed_on)
