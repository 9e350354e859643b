-- uses: review_deliveries
SELECT event_id, company_id, rating, review_date, channel
FROM review_deliveries
WHERE is_last AND is_valid
