-- uses: upsert_reviews
SELECT * EXCLUDE (load_no) FROM upsert_reviews
