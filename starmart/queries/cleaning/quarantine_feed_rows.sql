-- uses: typed_records
SELECT 'company_feed' AS feed, seq, raw.company_id AS raw_id,
  CASE WHEN NOT good_id THEN 'bad_id' WHEN NOT is_valid THEN 'bad_date' ELSE 'repeated' END
    AS reason
FROM typed_companies
JOIN company_feed raw USING (seq)
WHERE seq NOT IN (SELECT seq FROM clean_companies)
UNION ALL
SELECT feed, seq, raw_id,
  CASE
    WHEN NOT is_last THEN 'superseded'
    WHEN value IS NULL THEN 'bad_number'
    WHEN utc_time IS NULL THEN 'bad_date'
    WHEN NOT in_range THEN 'out_of_range'
    ELSE 'unknown_company'
  END
FROM typed_records
WHERE NOT (is_last AND is_valid)
