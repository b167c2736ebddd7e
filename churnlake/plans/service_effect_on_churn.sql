-- Churn with and without each service, overall and within groups of customers alike.
WITH long AS (
  UNPIVOT (SELECT contract_type, customer_segment, internet_service, churned::INT AS c, online_security, online_backup,
                  device_protection, tech_support, streaming_tv, streaming_movies
           FROM subscriber_staging WHERE churned IS NOT NULL)
  ON online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies INTO NAME service VALUE has
),
marked AS (
  SELECT *, count(*) FILTER (has = 'Yes') OVER g > 0 AND count(*) FILTER (has = 'No') OVER g > 0 AS both_kinds
  FROM long WHERE has IN ('Yes', 'No') WINDOW g AS (PARTITION BY service, contract_type, customer_segment, internet_service)
),
inside AS (
  SELECT service, count(*) AS n, 100 * (avg(c) FILTER (has = 'Yes') - avg(c) FILTER (has = 'No')) AS d
  FROM marked WHERE both_kinds GROUP BY service, contract_type, customer_segment, internet_service
),
names AS (SELECT unnest(['online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies']) AS service)
SELECT service,
  (SELECT count(*) FROM marked m WHERE m.service = names.service AND both_kinds) AS compared_customers,
  (SELECT count(*) FROM marked m WHERE m.service = names.service AND NOT both_kinds) AS left_out_customers,
  (SELECT 100 * (avg(c) FILTER (has = 'Yes') - avg(c) FILTER (has = 'No')) FROM marked m WHERE m.service = names.service AND both_kinds) AS plain_difference,
  (SELECT sum(n * d) / sum(n) FROM inside i WHERE i.service = names.service) AS adjusted_difference
FROM names
