-- Shares of every attribute value in the previous staging table and in a fresh build.
WITH old AS (SELECT attribute, value, customers FROM {{churn_by_attribute}}),
fresh AS (
  SELECT attribute, value, customers FROM (
    WITH subscriber_staging AS (SELECT * FROM {{build_silver}}) SELECT * FROM {{churn_by_attribute}})
),
both_sides AS (
  SELECT coalesce(o.attribute, f.attribute) AS attribute, coalesce(o.value, f.value) AS value,
    coalesce(o.customers, 0) AS old_customers, coalesce(f.customers, 0) AS new_customers
  FROM old o FULL JOIN fresh f ON o.attribute = f.attribute AND o.value IS NOT DISTINCT FROM f.value
),
shares AS (
  SELECT *, new_customers / (SELECT count(*) FROM {{build_silver}}) - old_customers / (SELECT count(*) FROM subscriber_staging) AS share_change
  FROM both_sides
)
SELECT *, sum(abs(share_change)) OVER (PARTITION BY attribute) / 2 AS attribute_shift FROM shares
