-- Customers whose total charges stray from monthly charge x tenure by more than 25 %.
WITH s AS (
  SELECT customer_id, tenure, monthly_charges, total_charges,
         (monthly_charges * tenure)::DECIMAL(20,2) AS expected_total
  FROM subscriber_staging
  WHERE tenure > 0 AND monthly_charges > 0
)
SELECT customer_id, tenure, monthly_charges, total_charges, expected_total,
  (sign(CAST((total_charges - expected_total) * 100 AS HUGEINT))
   * ((2 * 10000 * abs(CAST((total_charges - expected_total) * 100 AS HUGEINT)) + CAST(expected_total * 100 AS HUGEINT))
      // (2 * CAST(expected_total * 100 AS HUGEINT))) / 100)::DECIMAL(12,2) AS deviation_percent
FROM s
WHERE abs(total_charges - expected_total) * 100 > expected_total * 25
