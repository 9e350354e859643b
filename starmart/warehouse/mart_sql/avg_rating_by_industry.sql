-- Mean rating and review count per industry, as the industry stood on each review's day.
-- The fact is totalled per company version first, so a dominant company can't skew the join.
WITH per_version AS (
  SELECT company_key, count(*) AS reviews, sum(rating) AS stars
  FROM fact_review
  GROUP BY company_key
)
SELECT
  industry,
  round(sum(stars) / sum(reviews) * 100) / 100 AS avg_rating,
  sum(reviews) AS review_count
FROM per_version
JOIN dim_company USING (company_key)
GROUP BY industry
ORDER BY avg_rating DESC, review_count DESC, industry
