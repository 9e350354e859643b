-- uses: clean_reviews
SELECT channel, week_start, week(week_start)::SMALLINT AS week,
  count(*) FILTER (rating = 1) AS stars_1,
  count(*) FILTER (rating = 2) AS stars_2,
  count(*) FILTER (rating = 3) AS stars_3,
  count(*) FILTER (rating = 4) AS stars_4,
  count(*) FILTER (rating = 5) AS stars_5,
  count(*) AS review_count,
  avg(rating) AS avg_rating,
  count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_share
FROM (SELECT *, date_trunc('week', review_date)::DATE AS week_start FROM clean_reviews)
GROUP BY channel, week_start
