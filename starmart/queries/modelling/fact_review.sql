-- uses: dim_company, dim_channel
SELECT row_number() OVER (ORDER BY event_id) AS review_key, event_id, date_key, company_key,
  channel_key, rating
FROM clean_reviews
JOIN dim_date ON date = review_date::DATE
JOIN dim_channel ON channel_name = channel
JOIN dim_company USING (company_id)
WHERE date BETWEEN valid_from AND coalesce(valid_to, date)
