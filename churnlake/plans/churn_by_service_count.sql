-- Churn and revenue by the number of optional services taken (text 'Yes').
WITH s AS (
  SELECT *,
    (CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END + CASE WHEN online_backup = 'Yes' THEN 1 ELSE 0 END
     + CASE WHEN device_protection = 'Yes' THEN 1 ELSE 0 END + CASE WHEN tech_support = 'Yes' THEN 1 ELSE 0 END
     + CASE WHEN streaming_tv = 'Yes' THEN 1 ELSE 0 END + CASE WHEN streaming_movies = 'Yes' THEN 1 ELSE 0 END
    )::INTEGER AS service_count
  FROM subscriber_staging
)
SELECT service_count,
  count(*)::BIGINT AS customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue,
  CASE WHEN count(monthly_charges) > 0 THEN (sign(CAST(sum(monthly_charges) * 100 AS HUGEINT))
    * ((2 * abs(CAST(sum(monthly_charges) * 100 AS HUGEINT)) + count(monthly_charges)) // (2 * count(monthly_charges))) / 100)::DECIMAL(12,2) END AS avg_monthly_charges
FROM s
GROUP BY service_count
