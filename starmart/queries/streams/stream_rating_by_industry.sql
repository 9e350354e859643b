-- uses: export_wide_reviews
SELECT industry, date AS review_day, count(*) AS review_count, avg(rating) AS avg_rating
FROM export_wide_reviews
GROUP BY ALL
