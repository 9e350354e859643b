-- uses: premium_sum_by_city_month
FROM premium_sum_by_city_month
