-- uses: clean_reviews
SELECT event_id, company_id, review_date::DATE AS review_day, rating, company_key, valid_from
FROM clean_reviews
JOIN archive_company USING (company_id)
WHERE review_day BETWEEN valid_from AND coalesce(valid_to, review_day)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, company_key DESC) = 1
