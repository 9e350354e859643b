-- uses: export_wide_reviews
SELECT company_id, company_name, round(sum(rating) / count(*) * 100) / 100 AS avg_rating_90d,
  count(*) AS review_count_90d
FROM export_wide_reviews
WHERE date >= (SELECT max(date) - 90 FROM export_wide_reviews)
GROUP BY ALL
HAVING review_count_90d >= 5
ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
LIMIT 20
