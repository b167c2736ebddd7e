-- The segment with the highest rounded churn rate; ties to the smallest name.
SELECT customer_segment, churn_rate_percent
FROM {{churn_summary}}
ORDER BY churn_rate_percent DESC NULLS LAST, customer_segment ASC NULLS LAST
LIMIT 1
