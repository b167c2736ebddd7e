-- The contract x payment cell with the highest monthly revenue.
SELECT contract_type, payment_method, total_monthly_revenue
FROM {{revenue_analysis}}
ORDER BY total_monthly_revenue DESC NULLS LAST, contract_type ASC NULLS LAST, payment_method ASC NULLS LAST
LIMIT 1
