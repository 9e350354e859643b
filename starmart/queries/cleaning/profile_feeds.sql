WITH cells AS (
  SELECT 'company_feed' AS feed, column_name, cell FROM company_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, landed_on))))
  UNION ALL SELECT 'review_feed', column_name, cell FROM review_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, landed_on))))
  UNION ALL SELECT 'policy_feed', column_name, cell FROM policy_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, landed_on))))
),
described AS (
  SELECT *,
    regexp_replace(cell, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS core,
    count(cell) OVER (PARTITION BY feed, column_name, cell) AS copies
  FROM cells
),
profiled(feed, column_names) AS (VALUES
  ('company_feed', ['company_id', 'name', 'industry', 'city', 'created_at']),
  ('review_feed', ['event_id', 'company_id', 'rating', 'review_date', 'channel']),
  ('policy_feed', ['policy_id', 'company_id', 'premium_amount', 'start_date', 'status'])
)
SELECT feed, column_name,
  count(copies) AS row_count,
  count(copies) FILTER (cell IS NULL) AS null_count,
  count(*) FILTER (core = '') AS blank_count,
  count(*) FILTER (core <> '' AND core <> cell) AS padded_count,
  count(DISTINCT cell) AS distinct_count,
  max(length(cell))::INT AS max_length,
  first(cell ORDER BY copies DESC, cell) AS top_value,
  coalesce(max(copies), 0) AS top_count
FROM (SELECT feed, unnest(column_names) AS column_name FROM profiled)
LEFT JOIN described USING (feed, column_name)
GROUP BY feed, column_name
