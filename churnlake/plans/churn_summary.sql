-- Churn and revenue per tenure segment; rates and means rounded half away from
-- zero once, from exact integer cents.
SELECT
  customer_segment,
  count(*)::BIGINT AS total_customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned_customers,
  sum(CASE WHEN NOT churned THEN 1 ELSE 0 END)::BIGINT AS retained_customers,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_monthly_charges,
  CASE WHEN count(total_charges) > 0 THEN (sign(CAST(sum(total_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(total_charges) * 100 AS HUGEINT)) + count(total_charges)) // (2 * count(total_charges))) / 100)::DECIMAL(14,2) END AS avg_total_charges,
  CASE WHEN count(tenure) > 0 THEN (sign(sum(tenure)::HUGEINT)
    * ((20 * abs(sum(tenure)::HUGEINT) + count(tenure)) // (2 * count(tenure))) / 10)::DECIMAL(10,1) END AS avg_tenure_months,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS calculated_at
FROM subscriber_staging
GROUP BY customer_segment
