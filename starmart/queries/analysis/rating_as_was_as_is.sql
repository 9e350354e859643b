-- uses: export_wide_reviews
WITH both_views AS (
  SELECT rating, r.industry AS was, c.industry AS today,
    unnest(list_distinct([r.industry, c.industry])) AS industry
  FROM export_wide_reviews r
  JOIN (FROM dim_company WHERE is_current) c USING (company_id)
)
SELECT industry,
  count(*) FILTER (was = industry) AS was_count,
  avg(rating) FILTER (was = industry) AS was_avg_rating,
  count(*) FILTER (today = industry) AS now_count,
  avg(rating) FILTER (today = industry) AS now_avg_rating,
  count(*) FILTER (was = today) AS unmoved_count
FROM both_views
GROUP BY industry
