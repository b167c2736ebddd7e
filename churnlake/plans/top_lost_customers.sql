-- Per contract type, the ten churned customers with the highest monthly charge.
SELECT contract_type,
  row_number() OVER (PARTITION BY contract_type ORDER BY monthly_charges DESC, customer_id ASC NULLS LAST)::INTEGER AS rank,
  customer_id, monthly_charges, total_charges, tenure
FROM subscriber_staging
WHERE churned AND monthly_charges IS NOT NULL
QUALIFY rank <= 10
