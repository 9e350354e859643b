-- uses: typed_records
SELECT feed, record_id, count(*) AS copies, count(DISTINCT variant) AS variants,
  max(seq) AS last_seq, bool_or(is_last AND NOT is_valid) AND bool_or(is_valid) AS lost
FROM typed_records
GROUP BY feed, record_id
HAVING variants >= 2
