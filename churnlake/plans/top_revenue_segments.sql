-- The ten contract x payment cells with the highest monthly revenue.
SELECT
  row_number() OVER (ORDER BY total_monthly_revenue DESC NULLS LAST, contract_type ASC NULLS LAST,
                     payment_method ASC NULLS LAST)::INTEGER AS rank,
  contract_type, payment_method, customer_count, churned_count, churn_rate_percent, total_monthly_revenue,
  avg_revenue_per_customer, total_lifetime_revenue, at_risk_monthly_revenue, lost_lifetime_revenue
FROM {{revenue_analysis}}
QUALIFY rank <= 10
