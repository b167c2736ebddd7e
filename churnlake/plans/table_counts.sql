-- Row count of each gold model.
SELECT 'churn_summary' AS table_name, (SELECT count(*) FROM {{churn_summary}})::BIGINT AS row_count
UNION ALL SELECT 'revenue_analysis', (SELECT count(*) FROM {{revenue_analysis}})::BIGINT
UNION ALL SELECT 'service_churn_correlation', (SELECT count(*) FROM {{service_churn_correlation}})::BIGINT
UNION ALL SELECT 'executive_summary', (SELECT count(*) FROM {{executive_summary}})::BIGINT
