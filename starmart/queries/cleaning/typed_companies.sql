-- Every register row with standard text and its parsed time.
-- uses: parse_feed_times
SELECT
  seq, landed_on,
  upper(f.company_id) AS company_id,
  coalesce(name, 'Unknown Company') AS name,
  coalesce(industry, 'Unknown') AS industry,
  coalesce(city, 'Unknown') AS city,
  utc_time AS created_at,
  coalesce(regexp_full_match(upper(f.company_id), 'C\d{6}'), false) AS good_id,
  good_id AND utc_time IS NOT NULL AS is_valid
FROM (
  SELECT seq, landed_on, regexp_replace(COLUMNS(['company_id', 'name', 'industry', 'city']),
    '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
  FROM company_feed
) f
JOIN (FROM parse_feed_times WHERE feed = 'company_feed') USING (seq)
