-- One headline row over all staged customers.
SELECT
  count(*)::BIGINT AS total_customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS total_churned,
  CASE WHEN count(*) > 0 THEN (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) END AS overall_churn_rate,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue,
  sum(CASE WHEN churned THEN monthly_charges ELSE 0 END)::DECIMAL(20,2) AS at_risk_revenue,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_revenue_per_customer,
  CASE WHEN count(tenure) > 0 THEN (sign(sum(tenure)::HUGEINT)
    * ((20 * abs(sum(tenure)::HUGEINT) + count(tenure)) // (2 * count(tenure))) / 10)::DECIMAL(10,1) END AS avg_customer_tenure,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS report_timestamp
FROM subscriber_staging
