-- uses: export_wide_reviews
WITH entries AS (
  SELECT as_of, company_id, company_name,
    round(sum(rating) / count(*) * 100) / 100 AS avg_rating_90d, count(*) AS review_count_90d
  FROM (SELECT max(date) AS as_of FROM export_wide_reviews GROUP BY year, month)
  JOIN export_wide_reviews ON date BETWEEN as_of - 90 AND as_of
  GROUP BY ALL
  HAVING review_count_90d >= 5
)
SELECT as_of,
  (row_number() OVER (
    PARTITION BY as_of
    ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
  ))::INT AS position,
  * EXCLUDE (as_of)
FROM entries
QUALIFY position <= 20
