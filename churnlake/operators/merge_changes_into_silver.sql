-- The change feed upserted into the staging table: latest change per customer wins,
-- a winning delete removes the customer, untouched rows stay.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, change_id DESC) = 1
),
winners AS (SELECT *, TIMESTAMP '2026-07-01 00:00:00' AS stamp FROM latest WHERE op = 'upsert')
SELECT s.* FROM subscriber_staging s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customerID FROM latest)
UNION ALL
SELECT * FROM {{clean_change_winners}}
