-- Customers per (status, from segment, to segment) between the previous staging table and a fresh build.
WITH n AS (SELECT * FROM {{build_silver}})
SELECT CASE WHEN o.ingestion_timestamp IS NULL THEN 'added' WHEN n.ingestion_timestamp IS NULL THEN 'removed'
            ELSE 'kept' END AS status,
       o.customer_segment AS from_segment, n.customer_segment AS to_segment, count(*)::BIGINT AS customers
FROM subscriber_staging o FULL OUTER JOIN n ON o.customer_id IS NOT DISTINCT FROM n.customer_id
GROUP BY ALL
