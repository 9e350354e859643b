-- uses: clean_policies
SELECT row_number() OVER (ORDER BY status) AS status_key, status
FROM (SELECT DISTINCT status FROM clean_policies)
