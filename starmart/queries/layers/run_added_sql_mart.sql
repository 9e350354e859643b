SELECT status, year(calendar_date)::INT AS year,
  round(sum(premium_amount::DECIMAL(38, 6)), 2)::DOUBLE AS premium_sum, count(*) AS policy_count
FROM archive_premium
JOIN archive_status USING (status_key)
JOIN archive_date USING (date_key)
GROUP BY ALL
