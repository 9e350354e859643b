SELECT company_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count
FROM archive_company
WHERE company_id IS NOT NULL
GROUP BY company_id
HAVING current_count <> 1
