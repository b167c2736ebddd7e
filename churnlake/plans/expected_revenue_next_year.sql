-- Expected revenue by looking up survival for every month ahead, one comparison with the whole curve each.
WITH months AS (
  SELECT contract_type AS c, tenure AS t, count(*) AS n, count(*) FILTER (churned) AS gone
  FROM subscriber_staging WHERE churned IS NOT NULL AND tenure >= 0 GROUP BY ALL
),
risk AS (SELECT a.c, a.t, a.gone, sum(b.n) AS n FROM months a JOIN months b ON a.c IS NOT DISTINCT FROM b.c AND b.t >= a.t GROUP BY ALL),
curve AS (SELECT a.c, a.t, product(1 - b.gone::DOUBLE / b.n) AS s
          FROM risk a JOIN risk b ON a.c IS NOT DISTINCT FROM b.c AND b.t <= a.t GROUP BY ALL),
current_ones AS (SELECT * FROM subscriber_staging WHERE churned = false AND tenure >= 0 AND monthly_charges IS NOT NULL),
steps AS (SELECT DISTINCT contract_type AS c, tenure AS t, k FROM current_ones CROSS JOIN range(13) r(k)),
found AS (SELECT steps.c, steps.t, k, coalesce(arg_max(s, curve.t), 1) AS s
          FROM steps LEFT JOIN curve ON steps.c IS NOT DISTINCT FROM curve.c AND curve.t <= steps.t + k GROUP BY ALL),
outlook AS (SELECT c, t, max(s) FILTER (k = 12) / max(s) FILTER (k = 0) AS stay, sum(s) FILTER (k > 0) / max(s) FILTER (k = 0) AS ahead
            FROM found GROUP BY ALL)
SELECT customer_id, contract_type, tenure, monthly_charges, stay AS stay_probability, monthly_charges::DOUBLE * ahead AS expected_revenue
FROM current_ones JOIN outlook ON contract_type IS NOT DISTINCT FROM c AND tenure = t
