-- uses: typed_records
SELECT feed, landed_on, count(*) AS row_count,
  count(*) FILTER (value IS NULL) AS bad_number,
  count(*) FILTER (value IS NOT NULL AND NOT in_range) AS out_of_range,
  count(*) FILTER (utc_time IS NULL) AS bad_date,
  count(*) FILTER (NOT is_known) AS unknown_company,
  count(*) FILTER (is_valid) AS valid_count
FROM typed_records
GROUP BY feed, landed_on
