-- The twenty best-rated companies with five or more reviews since 90 days before the latest one.
-- Date keys sort like dates, so the period is a filter on the fact and needs no calendar join.
-- The fact is stored by month_key, so only the rows of the last four months are read.
WITH period AS (
  SELECT int(date_format(to_date(string(max(date_key)), 'yyyyMMdd') - 90, 'yyyyMMdd')) AS first_key
  FROM fact_review
  WHERE month_key = (SELECT max(month_key) FROM fact_review)
),
per_version AS (
  SELECT company_key, count(*) AS reviews, sum(rating) AS stars
  FROM fact_review
  WHERE month_key >= (SELECT first_key FROM period) div 100
    AND date_key >= (SELECT first_key FROM period)
  GROUP BY company_key
)
SELECT
  company_id,
  name AS company_name,
  round(sum(stars) / sum(reviews) * 100) / 100 AS avg_rating_90d,
  sum(reviews) AS review_count_90d
FROM per_version
JOIN dim_company USING (company_key)
GROUP BY company_id, name
HAVING review_count_90d >= 5
ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
LIMIT 20
