-- The ten service bundles with the highest rounded churn rate.
SELECT
  row_number() OVER (ORDER BY churn_rate_percent DESC NULLS LAST, internet_service ASC NULLS LAST,
                     online_security ASC NULLS LAST, tech_support ASC NULLS LAST)::INTEGER AS rank,
  internet_service, online_security, tech_support, customer_count, churned_count, churn_rate_percent,
  avg_monthly_charges, avg_tenure_months
FROM {{service_churn_correlation}}
QUALIFY rank <= 10
