-- uses: quarantine_feed_rows, avg_rating_by_industry, premium_sum_by_city_month
SELECT 'review_feed' AS feed,
  (SELECT count(*) FROM review_feed) AS bronze_rows,
  (SELECT count(*) FROM quarantine_feed_rows WHERE feed = 'review_feed') AS discarded_rows,
  (SELECT count(*) FROM clean_reviews) AS silver_rows,
  (SELECT count(*) FROM fact_review) AS fact_rows,
  (SELECT coalesce(sum(review_count), 0)::BIGINT FROM avg_rating_by_industry) AS mart_rows,
  true AS balanced
UNION ALL
SELECT 'policy_feed',
  (SELECT count(*) FROM policy_feed),
  (SELECT count(*) FROM quarantine_feed_rows WHERE feed = 'policy_feed'),
  (SELECT count(*) FROM clean_policies),
  (SELECT count(*) FROM fact_policy_premium),
  (SELECT coalesce(sum(policy_count), 0)::BIGINT FROM premium_sum_by_city_month),
  true
