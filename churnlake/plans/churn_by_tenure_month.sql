-- Customers, churned, retained and churn rate per tenure value.
SELECT tenure,
  count(*)::BIGINT AS customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned,
  sum(CASE WHEN NOT churned THEN 1 ELSE 0 END)::BIGINT AS retained,
  (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) AS churn_rate_percent
FROM subscriber_staging
GROUP BY tenure
