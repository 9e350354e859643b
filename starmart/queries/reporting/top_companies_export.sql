-- uses: stream_top_companies
SELECT row_number() OVER (ORDER BY position) AS position, * EXCLUDE (position)
FROM stream_top_companies
WHERE review_count_90d >= 10
