-- What the published objects count after the staging table was replaced: tables the old rows, the view the new ones.
SELECT 'churn_summary' AS object_name, 'table' AS kind, (SELECT count(*) FROM subscriber_staging) AS customers,
       'Aggregated churn metrics by customer lifecycle segment' AS description
UNION ALL
SELECT 'revenue_analysis', 'table', (SELECT count(*) FROM subscriber_staging),
       'Revenue breakdown by contract type and payment method with churn impact'
UNION ALL
SELECT 'service_churn_correlation', 'table',
       (SELECT coalesce(sum(n), 0)::BIGINT FROM (SELECT count(*) AS n FROM subscriber_staging WHERE internet_service IS NOT NULL
                                         GROUP BY internet_service, online_security, tech_support HAVING count(*) >= 10)),
       'Churn rates by service bundle combinations'
UNION ALL
SELECT 'executive_summary', 'view', (SELECT count(*) FROM {{build_silver}}), 'High-level KPIs for executive dashboard'
