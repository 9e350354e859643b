-- uses: register_versions, dim_date
SELECT company_key, company_id, name, city, industry,
  if(version_no = 1, least(observed_on, (SELECT min(date) FROM dim_date)), observed_on)
    AS valid_from,
  valid_to, is_current
FROM register_versions
WHERE register = 'whole'
