-- uses: avg_rating_by_industry
SELECT row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, industry) AS position, *
FROM avg_rating_by_industry
WHERE industry <> ''
