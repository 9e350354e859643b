-- uses: register_versions, clean_reviews
WITH placed AS (
  SELECT register, event_id, company_id, review_date::DATE AS review_day, name, city, industry
  FROM clean_reviews
  JOIN register_versions USING (company_id)
  WHERE version_no = 1 OR observed_on <= review_day
  QUALIFY version_no = max(version_no) OVER (PARTITION BY register, event_id)
)
SELECT event_id, o.company_id, o.review_day, o.name AS old_name, n.name AS new_name,
  o.city AS old_city, n.city AS new_city, o.industry AS old_industry, n.industry AS new_industry
FROM (FROM placed WHERE register = 'first') o
JOIN (FROM placed WHERE register = 'whole') n USING (event_id)
WHERE o.name <> n.name OR o.city <> n.city OR o.industry <> n.industry
