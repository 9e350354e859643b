-- uses: rating_view, premium_timeseries, top_companies_export
SELECT
  (SELECT count(DISTINCT industry) FROM rating_view) AS industry_count,
  (SELECT coalesce(sum(premium_sum), 0) FROM premium_timeseries) AS premium_total,
  (SELECT count(*) FROM top_companies_export) AS top_company_count
