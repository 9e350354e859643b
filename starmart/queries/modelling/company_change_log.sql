-- uses: dim_company
FROM (
  SELECT later.company_key, unnest(['name', 'city', 'industry']) AS attribute, later.company_id,
    later.valid_from AS changed_on,
    unnest([earlier.name, earlier.city, earlier.industry]) AS old_value,
    unnest([later.name, later.city, later.industry]) AS new_value
  FROM dim_company later
  JOIN dim_company earlier
    ON earlier.company_id = later.company_id AND earlier.company_key = later.company_key - 1
)
WHERE old_value <> new_value
