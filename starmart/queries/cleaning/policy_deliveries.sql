-- Every policy row under the silver table's column names.
-- uses: typed_records
SELECT
  record_id AS policy_id, company_id, value AS premium_amount, utc_time AS start_date,
  if(category IN ('active', 'lapsed', 'cancelled', 'pending'), category, 'unknown') AS status,
  seq, landed_on, load_no, is_last, is_valid
FROM typed_records
WHERE feed = 'policy_feed'
