-- Every review row under the silver table's column names.
-- uses: typed_records
SELECT
  record_id AS event_id, company_id,
  try_cast(floor(value) AS TINYINT) AS rating,
  utc_time AS review_date,
  coalesce(regexp_replace(category, '[\s\v\x1c-\x1f\x85\pZ]+', '_', 'g'), 'none') AS channel,
  seq, load_no, is_last, is_valid
FROM typed_records
WHERE feed = 'review_feed'
