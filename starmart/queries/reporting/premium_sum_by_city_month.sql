-- uses: wide_policies
SELECT city, year, month, round(sum(premium_amount::DECIMAL(38, 6)), 2)::DOUBLE AS premium_sum,
  count(*) AS policy_count
FROM wide_policies
GROUP BY ALL
