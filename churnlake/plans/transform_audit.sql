-- Audit of one staging build of the extract.
WITH keyed AS (
  SELECT customerID AS k,
         tenure, MonthlyCharges, source_file, line_number
  FROM subscriber_extract
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY source_file, line_number) AS rn FROM keyed) WHERE rn = 1
), s AS (SELECT * FROM {{build_silver}}),
pre AS (
  SELECT
    count(*) FILTER (WHERE regexp_full_match(tenure, '[+-]?[0-9]+(\.[0-9]+)?')
                     AND try_cast(regexp_extract(tenure, '^([+-]?[0-9]+)', 1) AS INTEGER) < 0) AS negative_tenure,
    count(*) FILTER (WHERE regexp_full_match(MonthlyCharges, '[+-]?[0-9]+(\.[0-9]+)?')
                     AND try_cast(MonthlyCharges AS DECIMAL(10,2)) < 0) AS negative_monthly_charges
  FROM kept
)
SELECT
  (SELECT count(*) FROM subscriber_extract)::BIGINT AS initial_rows,
  (SELECT count(*) FROM s)::BIGINT AS final_rows,
  ((SELECT count(*) FROM subscriber_extract) - (SELECT count(*) FROM s))::BIGINT AS rows_removed,
  ((SELECT count(*) FROM keyed) - (SELECT count(DISTINCT k) + max(CASE WHEN k IS NULL THEN 1 ELSE 0 END) FROM keyed))::BIGINT AS duplicate_rows,
  (SELECT negative_tenure FROM pre)::BIGINT AS negative_tenure,
  (SELECT negative_monthly_charges FROM pre)::BIGINT AS negative_monthly_charges,
  (SELECT sum(
     (customer_id IS NULL)::INT + (gender IS NULL)::INT + (senior_citizen IS NULL)::INT + (partner IS NULL)::INT
     + (dependents IS NULL)::INT + (tenure IS NULL)::INT + (phone_service IS NULL)::INT + (multiple_lines IS NULL)::INT
     + (internet_service IS NULL)::INT + (online_security IS NULL)::INT + (online_backup IS NULL)::INT
     + (device_protection IS NULL)::INT + (tech_support IS NULL)::INT + (streaming_tv IS NULL)::INT
     + (streaming_movies IS NULL)::INT + (contract_type IS NULL)::INT + (paperless_billing IS NULL)::INT
     + (payment_method IS NULL)::INT + (monthly_charges IS NULL)::INT + (total_charges IS NULL)::INT
     + (avg_monthly_revenue IS NULL)::INT + (customer_segment IS NULL)::INT + (churned IS NULL)::INT
     + (ingestion_timestamp IS NULL)::INT) FROM s)::BIGINT AS remaining_null_cells,
  ((SELECT count(*) FROM s) - (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM s))::BIGINT AS remaining_duplicates
