-- After the restart, the totals are those of an undisturbed build.
-- uses: export_wide_reviews, wide_policies
SELECT industry, count(rating) AS review_count, coalesce(sum(rating), 0)::BIGINT AS rating_sum,
  count(premium_amount) AS policy_count, coalesce(sum(premium_amount), 0) AS premium_sum
FROM (FROM export_wide_reviews UNION ALL BY NAME FROM wide_policies)
GROUP BY industry
