-- Churned customers' share of monthly revenue (1 place) and its yearly amount.
SELECT
  CASE WHEN total_monthly_revenue <> 0 THEN
    (sign(CAST(at_risk_revenue * 100 AS HUGEINT)) * sign(CAST(total_monthly_revenue * 100 AS HUGEINT))
     * ((2 * 1000 * abs(CAST(at_risk_revenue * 100 AS HUGEINT)) + abs(CAST(total_monthly_revenue * 100 AS HUGEINT)))
        // (2 * abs(CAST(total_monthly_revenue * 100 AS HUGEINT)))) / 10)::DECIMAL(5,1) END AS at_risk_percent,
  (at_risk_revenue * 12)::DECIMAL(22,2) AS annual_impact
FROM {{executive_summary}}
