-- uses: clean_reviews
SELECT row_number() OVER (ORDER BY channel) AS channel_key, channel AS channel_name
FROM (SELECT DISTINCT channel FROM clean_reviews)
