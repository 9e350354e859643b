-- uses: repair_company_history
WITH rows AS (
  SELECT 'review' AS fact, event_id AS record_id, date_key, company_key, channel_key AS label_key,
    rating::DOUBLE AS measure
  FROM archive_review
  UNION ALL
  SELECT 'premium', policy_id, date_key, company_key, status_key, premium_amount
  FROM archive_premium
),
variants AS (SELECT *, count(*) AS repeats FROM rows GROUP BY ALL),
records AS (
  SELECT fact, record_id, sum(repeats)::BIGINT AS copies, count(*) > 1 AS differs,
    min(COLUMNS('_key$|^measure$'))
  FROM variants
  GROUP BY fact, record_id
),
days AS (
  SELECT date_key, min(calendar_date) AS day
  FROM archive_date GROUP BY ALL HAVING count(DISTINCT calendar_date) = 1
),
companies AS (
  SELECT company_key, min(company_id) AS firm
  FROM archive_company GROUP BY ALL HAVING count(DISTINCT company_id) = 1
),
labels AS (
  SELECT fact, label_key,
    lower(regexp_replace(min(text), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'))
      AS word
  FROM (
    SELECT 'review', * FROM archive_channel UNION ALL SELECT 'premium', * FROM archive_status
  ) AS lookups(fact, label_key, text)
  GROUP BY ALL HAVING count(DISTINCT text) = 1
),
judged AS (
  SELECT fact, record_id, copies, day, firm, measure,
    CASE
      WHEN fact = 'review'
        THEN coalesce(regexp_replace(word, '[\s\v\x1c-\x1f\x85\pZ]+', '_', 'g'), 'none')
      WHEN word IN ('active', 'lapsed', 'cancelled', 'pending') THEN word
      ELSE 'unknown'
    END AS label,
    CASE
      WHEN record_id IS NULL THEN 'no_id'
      WHEN differs THEN 'conflict'
      WHEN if(fact = 'review', measure BETWEEN 1 AND 5, isfinite(measure) AND measure > 0)
        IS NOT TRUE THEN 'bad_measure'
      WHEN day IS NULL THEN 'no_date'
      WHEN firm IN (SELECT company_id FROM repair_company_history) THEN 'migrated'
      ELSE 'no_company'
    END AS outcome
  FROM records
  LEFT JOIN days USING (date_key)
  LEFT JOIN companies USING (company_key)
  LEFT JOIN labels USING (fact, label_key)
),
migrated AS (
  SELECT fact, record_id, day, company_id, min(company_key) AS company_key, label, measure
  FROM judged
  JOIN repair_company_history ON company_id = firm AND day <= coalesce(valid_to, day)
  WHERE outcome = 'migrated'
  GROUP BY ALL
)
FROM (SELECT fact, record_id, copies, outcome FROM judged)
LEFT JOIN migrated USING (fact, record_id)
