-- Keys per status between the change-maintained staging table and a rebuild from the extract.
WITH mg AS (SELECT * FROM {{merge_changes_into_silver}}),
n AS (SELECT * FROM {{build_silver}}),
m AS (
  SELECT CASE WHEN n.ingestion_timestamp IS NULL THEN 'only_merged'
              WHEN mg.ingestion_timestamp IS NULL THEN 'only_extract'
              WHEN (mg.gender, mg.senior_citizen, mg.partner, mg.dependents, mg.tenure, mg.phone_service,
                    mg.multiple_lines, mg.internet_service, mg.online_security, mg.online_backup,
                    mg.device_protection, mg.tech_support, mg.streaming_tv, mg.streaming_movies, mg.contract_type,
                    mg.paperless_billing, mg.payment_method, mg.monthly_charges, mg.total_charges,
                    mg.avg_monthly_revenue, mg.customer_segment, mg.churned)
                   IS DISTINCT FROM
                   (n.gender, n.senior_citizen, n.partner, n.dependents, n.tenure, n.phone_service,
                    n.multiple_lines, n.internet_service, n.online_security, n.online_backup,
                    n.device_protection, n.tech_support, n.streaming_tv, n.streaming_movies, n.contract_type,
                    n.paperless_billing, n.payment_method, n.monthly_charges, n.total_charges,
                    n.avg_monthly_revenue, n.customer_segment, n.churned) THEN 'different'
              ELSE 'same' END AS status
  FROM mg FULL OUTER JOIN n ON mg.customer_id IS NOT DISTINCT FROM n.customer_id
)
SELECT s.status, coalesce(c.customers, 0)::BIGINT AS customers
FROM (VALUES ('same'), ('different'), ('only_merged'), ('only_extract')) s(status)
LEFT JOIN (SELECT status, count(*) AS customers FROM m GROUP BY status) c USING (status)
