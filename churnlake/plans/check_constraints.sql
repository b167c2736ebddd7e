-- Violations of each declared staging rule on a fresh staging build.
WITH s AS (SELECT * FROM {{build_silver}}),
c AS (
  SELECT
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_not_null,
    count(customer_id) - count(DISTINCT customer_id) AS customer_id_unique,
    count(*) FILTER (WHERE tenure < 0) AS tenure_nonnegative,
    count(*) FILTER (WHERE monthly_charges < 0) AS monthly_charges_nonnegative,
    count(*) FILTER (WHERE total_charges < 0) AS total_charges_nonnegative,
    count(*) FILTER (WHERE length(customer_id) > 50) AS length_customer_id,
    count(*) FILTER (WHERE length(gender) > 10) AS length_gender,
    count(*) FILTER (WHERE length(multiple_lines) > 20) AS length_multiple_lines,
    count(*) FILTER (WHERE length(internet_service) > 20) AS length_internet_service,
    count(*) FILTER (WHERE length(online_security) > 20) AS length_online_security,
    count(*) FILTER (WHERE length(online_backup) > 20) AS length_online_backup,
    count(*) FILTER (WHERE length(device_protection) > 20) AS length_device_protection,
    count(*) FILTER (WHERE length(tech_support) > 20) AS length_tech_support,
    count(*) FILTER (WHERE length(streaming_tv) > 20) AS length_streaming_tv,
    count(*) FILTER (WHERE length(streaming_movies) > 20) AS length_streaming_movies,
    count(*) FILTER (WHERE length(contract_type) > 30) AS length_contract_type,
    count(*) FILTER (WHERE length(payment_method) > 50) AS length_payment_method
  FROM s
)
SELECT rule_name, violations::BIGINT AS violations
FROM c UNPIVOT (violations FOR rule_name IN (
  customer_id_not_null, customer_id_unique, tenure_nonnegative, monthly_charges_nonnegative,
  total_charges_nonnegative, length_customer_id, length_gender, length_multiple_lines,
  length_internet_service, length_online_security, length_online_backup, length_device_protection,
  length_tech_support, length_streaming_tv, length_streaming_movies, length_contract_type,
  length_payment_method))
