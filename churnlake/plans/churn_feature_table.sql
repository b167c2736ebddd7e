-- Features as of 2026-04-01; only the label looks at later changes.
WITH used AS (SELECT DISTINCT change_id, customerID AS k, changed_at AS t, op, Churn FROM subscriber_changes WHERE changed_at IS NOT NULL),
behaviour AS (
  SELECT k, count(*) FILTER (t > TIMESTAMP '2026-04-01' - INTERVAL 90 DAY AND t <= TIMESTAMP '2026-04-01') AS before,
         bool_or(t > TIMESTAMP '2026-04-01' AND t <= TIMESTAMP '2026-04-01' + INTERVAL 90 DAY
                 AND (op = 'delete' OR Churn IS NOT DISTINCT FROM 'Yes')) AS gone
  FROM used GROUP BY k
)
SELECT a.* EXCLUDE (churned, ingestion_timestamp), coalesce(before, 0)::BIGINT AS changes_before,
       (a.monthly_charges - s.monthly_charges)::DECIMAL(12,2) AS charge_change, coalesce(gone, false) AS left_after
FROM {{subscriber_state_as_of}} a LEFT JOIN behaviour ON a.customer_id = k LEFT JOIN subscriber_staging s ON a.customer_id = s.customer_id
WHERE a.churned = false
