-- uses: typed_records
SELECT feed, company_id, count(*) AS row_count,
  min(landed_on) AS first_landed, max(landed_on) AS last_landed,
  if(company_id IN (SELECT company_id FROM typed_companies), 'rejected', 'never_sent') AS cause
FROM typed_records
WHERE company_id IS NOT NULL AND NOT is_known
GROUP BY feed, company_id
