-- uses: fact_review
SELECT event_id, rating, date, year, month, week, weekday_name, company_id, name AS company_name,
  city, industry, is_current, channel_name
FROM fact_review
JOIN dim_date USING (date_key)
JOIN dim_company USING (company_key)
JOIN dim_channel USING (channel_key)
