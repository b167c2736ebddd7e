-- Churn rate and mean monthly charge per contract type and tenure segment.
SELECT contract_type, customer_segment,
  count(*)::BIGINT AS customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_monthly_charges
FROM subscriber_staging
GROUP BY contract_type, customer_segment
