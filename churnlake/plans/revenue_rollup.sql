-- Cells, contract subtotals and the grand total of monthly revenue and churn.
SELECT
  CASE grouping(contract_type, payment_method) WHEN 0 THEN 'cell' WHEN 1 THEN 'contract' ELSE 'total' END AS level,
  contract_type, payment_method,
  count(*)::BIGINT AS customers,
  sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS churned,
  sum(monthly_charges)::DECIMAL(20,2) AS total_monthly_revenue,
  sum(CASE WHEN churned THEN monthly_charges ELSE 0 END)::DECIMAL(20,2) AS at_risk_monthly_revenue
FROM subscriber_staging
GROUP BY ROLLUP (contract_type, payment_method)
