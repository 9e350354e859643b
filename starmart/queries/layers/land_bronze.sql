SELECT 'company_feed' AS feed, row_number() OVER (ORDER BY seq) AS position,
  company_id AS field_1, name AS field_2, industry AS field_3, city AS field_4,
  created_at AS field_5
FROM company_feed
UNION ALL
SELECT 'review_feed', row_number() OVER (ORDER BY seq), * EXCLUDE (seq, landed_on)
FROM review_feed
UNION ALL
SELECT 'policy_feed', row_number() OVER (ORDER BY seq),
  nullif(COLUMNS(* EXCLUDE (seq, landed_on)), '')
FROM policy_feed
