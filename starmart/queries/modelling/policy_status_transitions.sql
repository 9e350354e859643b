-- uses: policy_history
SELECT date_trunc('month', later.valid_from)::DATE AS month_start,
  earlier.status AS from_status, later.status AS to_status,
  count(*) AS transition_count, count(DISTINCT later.policy_id) AS policy_count,
  sum(later.premium_amount) AS premium_sum
FROM policy_history later
JOIN policy_history earlier
  ON earlier.policy_id = later.policy_id AND earlier.version_no = later.version_no - 1
WHERE earlier.status <> later.status
GROUP BY ALL
