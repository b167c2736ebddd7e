-- Each price with the one before it, and whether any later change within 90 days is a leaving one.
WITH feed AS (
  SELECT DISTINCT change_id, customerID AS k, changed_at AS made, Contract AS contract_type,
    CASE WHEN op = 'upsert' AND regexp_full_match(MonthlyCharges, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(MonthlyCharges AS DECIMAL(10,2)) END AS price,
    op = 'delete' OR Churn IS NOT DISTINCT FROM 'Yes' AS leaves
  FROM subscriber_changes WHERE changed_at IS NOT NULL AND regexp_full_match(customerID, '[0-9]{4}-[A-Z]{5}')
),
prices AS (
  SELECT k, made, change_id, contract_type, price, leaves FROM feed WHERE price > 0
  UNION ALL SELECT customer_id, NULL, NULL, NULL, monthly_charges, false FROM subscriber_staging WHERE monthly_charges > 0
),
compared AS (SELECT *, lag(price) OVER (PARTITION BY k ORDER BY made NULLS FIRST, change_id) AS old FROM prices),
judged AS (
  SELECT contract_type, CASE WHEN price > old THEN 'raised' WHEN price < old THEN 'lowered' ELSE 'same' END AS direction,
    EXISTS (SELECT 1 FROM feed f WHERE f.k = c.k AND f.leaves AND (f.made > c.made OR f.made = c.made AND f.change_id > c.change_id)
            AND f.made <= c.made + INTERVAL 90 DAY) AS followed
  FROM compared c
  WHERE made IS NOT NULL AND old IS NOT NULL AND NOT leaves AND made <= (SELECT max(changed_at) FROM subscriber_changes) - INTERVAL 90 DAY
)
SELECT contract_type, direction, count(*) AS prices, count(*) FILTER (followed) AS followed_by_leaving,
  ((20000 * count(*) FILTER (followed) + count(*)) // (2 * count(*)) / 100)::DECIMAL(5,2) AS leaving_percent
FROM judged GROUP BY ALL
