-- Cross-layer check: extract rows, staging rows and churned, and the headline row.
WITH s AS (SELECT * FROM {{build_silver}}),
b AS (SELECT count(*)::BIGINT AS bronze_rows FROM subscriber_extract),
sv AS (SELECT count(*)::BIGINT AS silver_rows, count(*) FILTER (WHERE churned)::BIGINT AS silver_churned FROM s),
g AS (SELECT count(*)::BIGINT AS gold_total_customers,
             sum(CASE WHEN churned THEN 1 ELSE 0 END)::BIGINT AS gold_total_churned FROM s)
SELECT bronze_rows, silver_rows, silver_churned, gold_total_customers, gold_total_churned,
       coalesce(silver_rows = gold_total_customers AND silver_churned = coalesce(gold_total_churned, 0)
                AND silver_rows > 0 AND silver_rows <= bronze_rows, FALSE) AS passed
FROM b, sv, g
