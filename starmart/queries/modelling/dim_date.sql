-- uses: clean_reviews, clean_policies
WITH used AS (
  SELECT review_date::DATE AS d FROM clean_reviews UNION SELECT start_date::DATE FROM clean_policies
),
span AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM used)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::SMALLINT AS year,
  month(d)::TINYINT AS month, day(d)::TINYINT AS day, week(d)::SMALLINT AS week,
  dayname(d) AS weekday_name
FROM span
