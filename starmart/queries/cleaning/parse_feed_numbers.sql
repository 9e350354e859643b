WITH texts AS (
  SELECT 'review_feed' AS feed, seq, rating AS raw FROM review_feed
  UNION ALL SELECT 'policy_feed', seq, premium_amount FROM policy_feed
),
stripped AS (
  SELECT feed, seq,
    regexp_replace(raw, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS digits
  FROM texts
)
SELECT feed, seq,
  CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(digits AS DOUBLE)) THEN try_cast(digits AS DOUBLE) END AS value
FROM stripped
