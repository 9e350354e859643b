-- uses: review_deliveries
SELECT event_id, company_id, rating, review_date, channel, seq, load_no
FROM review_deliveries
WHERE is_last AND is_valid
