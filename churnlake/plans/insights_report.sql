-- Insights as (section, subject, metric, value) rows.
WITH es AS (SELECT * FROM {{executive_summary}}),
     cs AS (SELECT * FROM {{churn_summary}}),
     rr AS (SELECT * FROM {{revenue_risk}}),
     hc AS (SELECT * FROM {{highest_churn_segment}}),
     hv AS (SELECT * FROM {{highest_value_segment}})
SELECT 'overall_health' AS section, 'all' AS subject, 'total_customers' AS metric, total_customers::DECIMAL(22,2) AS value FROM es
UNION ALL SELECT 'overall_health', 'all', 'total_churned', total_churned::DECIMAL(22,2) FROM es
UNION ALL SELECT 'overall_health', 'all', 'overall_churn_rate', overall_churn_rate::DECIMAL(22,2) FROM es
UNION ALL SELECT 'overall_health', 'all', 'total_monthly_revenue', total_monthly_revenue::DECIMAL(22,2) FROM es
UNION ALL SELECT 'overall_health', 'all', 'at_risk_revenue', at_risk_revenue::DECIMAL(22,2) FROM es
UNION ALL SELECT 'segment_performance', customer_segment, 'total_customers', total_customers::DECIMAL(22,2) FROM cs
UNION ALL SELECT 'segment_performance', customer_segment, 'churn_rate_percent', churn_rate_percent::DECIMAL(22,2) FROM cs
UNION ALL SELECT 'segment_performance', customer_segment, 'total_monthly_revenue', total_monthly_revenue::DECIMAL(22,2) FROM cs
UNION ALL SELECT 'revenue_risk', 'all', 'at_risk_percent', at_risk_percent::DECIMAL(22,2) FROM rr
UNION ALL SELECT 'revenue_risk', 'all', 'annual_impact', annual_impact::DECIMAL(22,2) FROM rr
UNION ALL SELECT 'recommended_actions', customer_segment, 'highest_churn_rate', churn_rate_percent::DECIMAL(22,2) FROM hc
UNION ALL SELECT 'recommended_actions', contract_type, 'highest_value_revenue', total_monthly_revenue::DECIMAL(22,2) FROM hv
