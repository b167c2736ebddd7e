-- Staging validation: records, distinct keys, churned, NULL keys, churn rate and rows per segment.
WITH seg AS (
  SELECT customer_segment, count(*) AS n FROM subscriber_staging GROUP BY customer_segment
)
SELECT
  count(*)::BIGINT AS total_records,
  count(DISTINCT customer_id)::BIGINT AS unique_customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned_count,
  sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_check,
  CASE WHEN count(*) > 0 THEN (((20000 * sum(CASE WHEN churned THEN 1 ELSE 0 END)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(5,2) END AS churn_rate_percent,
  (SELECT list({'customer_segment': customer_segment, 'count': n::BIGINT} ORDER BY customer_segment ASC NULLS LAST) FROM seg) AS segment_distribution
FROM subscriber_staging
