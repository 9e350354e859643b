-- uses: clean_companies
WITH RECURSIVE identities AS (
  FROM (
    SELECT DISTINCT company_id,
      regexp_replace(lower(COLUMNS(['name', 'city'])), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')
    FROM clean_companies
  )
  WHERE name NOT IN ('', 'unknown company') AND city NOT IN ('', 'unknown')
),
reached(company_id, other_id) AS (
  SELECT company_id, company_id FROM clean_companies
  UNION
  SELECT reached.company_id, far.company_id
  FROM reached
  JOIN identities near ON near.company_id = reached.other_id
  JOIN identities far USING (name, city)
)
SELECT company_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached
GROUP BY company_id
