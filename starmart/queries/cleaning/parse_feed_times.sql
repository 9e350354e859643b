WITH texts AS (
  SELECT 'company_feed' AS feed, seq, created_at AS raw FROM company_feed
  UNION ALL SELECT 'review_feed', seq, review_date FROM review_feed
  UNION ALL SELECT 'policy_feed', seq, start_date FROM policy_feed
),
pieces AS (
  SELECT feed, seq, unnest(regexp_extract(
    regexp_replace(raw, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'),
    '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?'
      || '(?:Z|([+-])(\d\d):(\d\d))?)?$',
    ['ymd', 'hh', 'mi', 'ss', 'fraction', 'sign', 'zone_hh', 'zone_mi']))
  FROM texts
),
numbers AS (
  SELECT
    feed, seq, sign,
    try_cast(ymd AS DATE) AS local_day,
    ('0' || COLUMNS('hh|mi|ss'))::BIGINT,
    rpad(fraction, 6, '0')::BIGINT AS micros
  FROM pieces
),
instants AS (
  SELECT feed, seq,
    CASE WHEN year(local_day) BETWEEN 1678 AND 2261 AND hh < 24 AND mi < 60 AND ss < 60
        AND zone_mi < 60 AND zone_hh * 60 + zone_mi <= 18 * 60
      THEN local_day + to_microseconds(((hh * 60 + mi) * 60 + ss) * 1000000 + micros)
        - to_minutes(if(sign = '-', -1, 1) * (zone_hh * 60 + zone_mi))
    END AS utc_time
  FROM numbers
)
SELECT *, strftime(utc_time, '%Y%m%d')::INT AS date_key FROM instants
