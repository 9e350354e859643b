-- uses: top_companies_by_rating_last_90_days
SELECT
  (row_number() OVER (
    ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
  ))::INT AS position,
  *
FROM top_companies_by_rating_last_90_days
