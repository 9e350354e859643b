-- uses: typed_records
SELECT feed, record_id, company_id, landed_on AS parked_on, released_on,
  (released_on - landed_on)::INT AS waited_days
FROM typed_records
LEFT JOIN (
  SELECT company_id, min(landed_on) AS released_on FROM typed_companies WHERE is_valid GROUP BY ALL
) USING (company_id)
WHERE is_last AND in_range AND utc_time IS NOT NULL AND company_id IS NOT NULL
  AND (released_on IS NULL OR landed_on < released_on)
