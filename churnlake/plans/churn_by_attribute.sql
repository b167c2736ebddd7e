-- Churn rate and monthly revenue for every value of every attribute.
WITH long AS (
  SELECT a.attribute, a.value, churned, monthly_charges
  FROM subscriber_staging,
  LATERAL (SELECT unnest([
    {'attribute': 'gender', 'value': gender},
    {'attribute': 'senior_citizen', 'value': CAST(senior_citizen AS VARCHAR)},
    {'attribute': 'partner', 'value': CAST(partner AS VARCHAR)},
    {'attribute': 'dependents', 'value': CAST(dependents AS VARCHAR)},
    {'attribute': 'phone_service', 'value': CAST(phone_service AS VARCHAR)},
    {'attribute': 'multiple_lines', 'value': multiple_lines},
    {'attribute': 'internet_service', 'value': internet_service},
    {'attribute': 'online_security', 'value': online_security},
    {'attribute': 'online_backup', 'value': online_backup},
    {'attribute': 'device_protection', 'value': device_protection},
    {'attribute': 'tech_support', 'value': tech_support},
    {'attribute': 'streaming_tv', 'value': streaming_tv},
    {'attribute': 'streaming_movies', 'value': streaming_movies},
    {'attribute': 'contract_type', 'value': contract_type},
    {'attribute': 'paperless_billing', 'value': CAST(paperless_billing AS VARCHAR)},
    {'attribute': 'payment_method', 'value': payment_method},
    {'attribute': 'customer_segment', 'value': customer_segment}
  ], recursive := true)) a
)
SELECT attribute, value,
  count(*)::BIGINT AS customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue
FROM long
GROUP BY attribute, value
