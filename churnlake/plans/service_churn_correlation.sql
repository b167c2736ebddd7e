-- Churn per internet service, online security and tech support bundle of 10+ customers.
SELECT
  internet_service, online_security, tech_support,
  count(*)::BIGINT AS customer_count,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned_count,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_monthly_charges,
  CASE WHEN count(tenure) > 0 THEN (sign(sum(tenure)::HUGEINT)
    * ((20 * abs(sum(tenure)::HUGEINT) + count(tenure)) // (2 * count(tenure))) / 10)::DECIMAL(10,1) END AS avg_tenure_months
FROM subscriber_staging
WHERE internet_service IS NOT NULL
GROUP BY internet_service, online_security, tech_support
HAVING count(*) >= 10
