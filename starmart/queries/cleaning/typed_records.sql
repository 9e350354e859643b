-- Every review and policy row with standard text, parsed values and the outcome of each test.
-- uses: parse_feed_times, parse_feed_numbers, clean_companies
WITH delivered AS (
  SELECT 'review_feed' AS feed, seq, landed_on, event_id AS raw_id,
    [company_id, rating, review_date, channel] AS variant,
    coalesce(event_id, 'None') AS record_id, company_id AS owner, channel AS category
  FROM review_feed
  UNION ALL
  SELECT 'policy_feed', seq, landed_on, policy_id,
    [company_id, premium_amount, start_date, status],
    coalesce(nullif(policy_id, ''), 'nan'), company_id, status
  FROM policy_feed
),
stripped AS (
  SELECT feed, seq, landed_on, raw_id, variant,
    regexp_replace(COLUMNS(['record_id', 'owner', 'category']),
      '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
  FROM delivered
)
SELECT
  feed, seq, landed_on, raw_id, variant, record_id, value, utc_time,
  upper(owner) AS company_id,
  lower(category) AS category,
  (landed_on >= DATE '2025-05-01')::INT + (landed_on >= DATE '2025-06-01')::INT AS load_no,
  seq = max(seq) OVER (PARTITION BY feed, record_id) AS is_last,
  coalesce(if(feed = 'review_feed', value BETWEEN 1 AND 5, value > 0), false) AS in_range,
  coalesce(upper(owner) IN (SELECT company_id FROM clean_companies), false) AS is_known,
  coalesce(in_range AND utc_time IS NOT NULL
    AND upper(owner) IN (SELECT company_id FROM clean_companies), false) AS is_valid
FROM stripped
JOIN parse_feed_times USING (feed, seq)
JOIN parse_feed_numbers USING (feed, seq)
