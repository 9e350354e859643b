-- uses: export_wide_reviews
SELECT industry, round(sum(rating) / count(*) * 100) / 100 AS avg_rating, count(*) AS review_count
FROM export_wide_reviews
GROUP BY ALL
