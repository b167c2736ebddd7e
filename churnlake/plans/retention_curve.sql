-- Survival by tenure month (product-limit estimate; current customers censored).
WITH per_t AS (
  SELECT tenure, count(*) AS n,
         count(*) FILTER (WHERE churned) AS left_count,
         count(*) FILTER (WHERE NOT churned) AS still_subscribed
  FROM subscriber_staging
  WHERE churned IS NOT NULL AND tenure IS NOT NULL AND tenure >= 0
  GROUP BY tenure
), risk AS (
  SELECT *, sum(n) OVER (ORDER BY tenure DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
  FROM per_t
)
SELECT tenure::INTEGER AS tenure, at_risk::BIGINT AS at_risk, left_count::BIGINT AS left_count,
       still_subscribed::BIGINT AS still_subscribed,
       product(1.0 - left_count::DOUBLE / at_risk::DOUBLE) OVER (ORDER BY tenure ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM risk
