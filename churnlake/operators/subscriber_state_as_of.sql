-- The subscriber table as of 2026-04-01: only changes made by then are applied.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM subscriber_changes
                 WHERE changed_at IS NOT NULL AND changed_at <= TIMESTAMP '2026-04-01 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) = 1
),
winners AS (SELECT *, changed_at AS stamp FROM latest WHERE op = 'upsert')
SELECT s.* FROM subscriber_staging s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customerID FROM latest)
UNION ALL
SELECT * FROM {{clean_change_winners}}
