-- Revenue and churn per contract type and payment method.
SELECT
  contract_type, payment_method,
  count(*)::BIGINT AS customer_count,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned_count,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_revenue_per_customer,
  sum(total_charges)::DECIMAL(22,2) AS total_lifetime_revenue,
  sum(CASE WHEN churned THEN monthly_charges ELSE 0 END)::DECIMAL(20,2) AS at_risk_monthly_revenue,
  sum(CASE WHEN churned THEN total_charges ELSE 0 END)::DECIMAL(22,2) AS lost_lifetime_revenue,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS calculated_at
FROM subscriber_staging
GROUP BY contract_type, payment_method
