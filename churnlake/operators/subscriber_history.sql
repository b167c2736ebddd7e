-- Versions of each subscriber with validity intervals.
WITH tok AS (
  SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
          '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS t
),
ch AS (
  SELECT c.*,
    CASE WHEN list_contains(t, tenure) THEN NULL ELSE tenure END AS tenure_raw,
    CASE WHEN list_contains(t, MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS monthly_raw,
    CASE WHEN list_contains(t, Contract) THEN NULL ELSE Contract END AS contract_raw,
    CASE WHEN list_contains(t, PaymentMethod) THEN NULL ELSE PaymentMethod END AS payment_raw,
    CASE WHEN list_contains(t, Churn) THEN NULL ELSE Churn END AS churn_raw
  FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL) c, tok
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tenure_raw, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN coalesce(try_cast(regexp_extract(tenure_raw, '^([+-]?[0-9]+)', 1) AS INTEGER), 0) ELSE 0 END AS tp,
    coalesce(CASE WHEN regexp_full_match(monthly_raw, '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN try_cast(monthly_raw AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS mp
  FROM ch
),
events AS (
  SELECT customer_id, 0 AS seq, 'base' AS kind, ingestion_timestamp AS ts, NULL::BIGINT AS change_id,
         contract_type, payment_method, monthly_charges, tenure, customer_segment, churned
  FROM subscriber_staging
  UNION ALL
  SELECT customerID, 1, op, changed_at, change_id, contract_raw, payment_raw,
         CASE WHEN mp < 0 THEN 0 ELSE mp END::DECIMAL(10,2),
         CASE WHEN tp < 0 THEN 0 ELSE tp END::INTEGER,
         CASE WHEN tp BETWEEN 0 AND 12 THEN 'New' WHEN tp BETWEEN 13 AND 36 THEN 'Growing'
              WHEN tp BETWEEN 37 AND 100 THEN 'Loyal' ELSE 'nan' END,
         CASE WHEN churn_raw = 'Yes' THEN TRUE WHEN churn_raw = 'No' THEN FALSE END
  FROM parsed
),
timed AS (
  SELECT *, lead(ts) OVER (PARTITION BY customer_id ORDER BY seq, ts, change_id NULLS FIRST) AS valid_to FROM events
)
SELECT customer_id,
  row_number() OVER (PARTITION BY customer_id ORDER BY seq, ts, change_id NULLS FIRST)::INTEGER AS version,
  change_id, ts::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to, valid_to IS NULL AS is_current,
  contract_type, payment_method, monthly_charges, tenure, customer_segment, churned
FROM timed
WHERE kind <> 'delete'
