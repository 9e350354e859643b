-- uses: clean_reviews
SELECT DISTINCT company_id, review_day,
  count(*) OVER (PARTITION BY company_id, review_day) AS day_count,
  count(*) OVER recent AS review_count_90d,
  CASE WHEN review_count_90d >= 5 THEN avg(rating) OVER recent END AS avg_rating_90d
FROM (SELECT *, review_date::DATE AS review_day FROM clean_reviews)
WINDOW recent AS (PARTITION BY company_id ORDER BY review_day RANGE INTERVAL 90 DAYS PRECEDING)
