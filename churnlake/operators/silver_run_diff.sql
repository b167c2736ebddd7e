-- Keys added, removed or changed between the previous staging table and a fresh build.
WITH n AS (SELECT * FROM {{build_silver}}),
m AS (
  SELECT o.customer_id AS ok, n.customer_id AS nk, o.ingestion_timestamp IS NOT NULL AS in_old,
         n.ingestion_timestamp IS NOT NULL AS in_new,
         list_filter([
           CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
           CASE WHEN o.senior_citizen IS DISTINCT FROM n.senior_citizen THEN 'senior_citizen' END,
           CASE WHEN o.partner IS DISTINCT FROM n.partner THEN 'partner' END,
           CASE WHEN o.dependents IS DISTINCT FROM n.dependents THEN 'dependents' END,
           CASE WHEN o.tenure IS DISTINCT FROM n.tenure THEN 'tenure' END,
           CASE WHEN o.phone_service IS DISTINCT FROM n.phone_service THEN 'phone_service' END,
           CASE WHEN o.multiple_lines IS DISTINCT FROM n.multiple_lines THEN 'multiple_lines' END,
           CASE WHEN o.internet_service IS DISTINCT FROM n.internet_service THEN 'internet_service' END,
           CASE WHEN o.online_security IS DISTINCT FROM n.online_security THEN 'online_security' END,
           CASE WHEN o.online_backup IS DISTINCT FROM n.online_backup THEN 'online_backup' END,
           CASE WHEN o.device_protection IS DISTINCT FROM n.device_protection THEN 'device_protection' END,
           CASE WHEN o.tech_support IS DISTINCT FROM n.tech_support THEN 'tech_support' END,
           CASE WHEN o.streaming_tv IS DISTINCT FROM n.streaming_tv THEN 'streaming_tv' END,
           CASE WHEN o.streaming_movies IS DISTINCT FROM n.streaming_movies THEN 'streaming_movies' END,
           CASE WHEN o.contract_type IS DISTINCT FROM n.contract_type THEN 'contract_type' END,
           CASE WHEN o.paperless_billing IS DISTINCT FROM n.paperless_billing THEN 'paperless_billing' END,
           CASE WHEN o.payment_method IS DISTINCT FROM n.payment_method THEN 'payment_method' END,
           CASE WHEN o.monthly_charges IS DISTINCT FROM n.monthly_charges THEN 'monthly_charges' END,
           CASE WHEN o.total_charges IS DISTINCT FROM n.total_charges THEN 'total_charges' END,
           CASE WHEN o.avg_monthly_revenue IS DISTINCT FROM n.avg_monthly_revenue THEN 'avg_monthly_revenue' END,
           CASE WHEN o.customer_segment IS DISTINCT FROM n.customer_segment THEN 'customer_segment' END,
           CASE WHEN o.churned IS DISTINCT FROM n.churned THEN 'churned' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM subscriber_staging o FULL OUTER JOIN n ON o.customer_id IS NOT DISTINCT FROM n.customer_id
)
SELECT coalesce(ok, nk) AS customer_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN in_old AND in_new THEN changed ELSE []::VARCHAR[] END AS changed_columns
FROM m
WHERE NOT in_old OR NOT in_new OR len(changed) > 0
