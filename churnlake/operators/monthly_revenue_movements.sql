-- Revenue movements by the long way: the whole customer table at every start of a month, then each two compared.
WITH months AS (SELECT DISTINCT date_trunc('month', changed_at)::TIMESTAMP AS m FROM subscriber_changes WHERE changed_at IS NOT NULL),
moments AS (SELECT m FROM months UNION SELECT m + INTERVAL 1 MONTH FROM months),
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL) c JOIN moments ON changed_at < m
  QUALIFY row_number() OVER (PARTITION BY customerID, m ORDER BY changed_at DESC, change_id DESC) = 1
),
winners AS (SELECT * EXCLUDE (m), m AS stamp FROM latest WHERE op = 'upsert'),
customers AS (
  SELECT s.customer_id, m, churned, monthly_charges FROM subscriber_staging s CROSS JOIN moments
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.customerID = s.customer_id AND l.m = moments.m)
  UNION ALL
  SELECT customer_id, ingestion_timestamp, churned, monthly_charges FROM {{clean_change_winners}}
),
active AS (SELECT customer_id AS k, m, coalesce(monthly_charges, 0) AS r FROM customers WHERE churned IS DISTINCT FROM true),
paired AS (
  SELECT months.m, a.r AS old, NULL AS new, a.k FROM months JOIN active a ON a.m = months.m
  UNION ALL
  SELECT months.m, NULL, b.r, b.k FROM months JOIN active b ON b.m = months.m + INTERVAL 1 MONTH
),
moved AS (SELECT m, k, max(old) AS old, max(new) AS new FROM paired GROUP BY m, k)
SELECT months.m::DATE AS month,
  coalesce(sum(old), 0)::DECIMAL(20,2) AS opening_revenue,
  count(*) FILTER (old IS NULL AND new IS NOT NULL) AS new_customers,
  coalesce(sum(new) FILTER (old IS NULL), 0)::DECIMAL(20,2) AS new_revenue,
  coalesce(sum(new - old) FILTER (new > old), 0)::DECIMAL(20,2) AS raised_revenue,
  coalesce(sum(old - new) FILTER (new < old), 0)::DECIMAL(20,2) AS lowered_revenue,
  count(*) FILTER (new IS NULL AND old IS NOT NULL) AS lost_customers,
  coalesce(sum(old) FILTER (new IS NULL), 0)::DECIMAL(20,2) AS lost_revenue,
  coalesce(sum(new), 0)::DECIMAL(20,2) AS closing_revenue
FROM months LEFT JOIN moved ON moved.m = months.m GROUP BY months.m
