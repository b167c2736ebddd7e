-- Staging row rules applied to change messages: reads a relation named `winners`
-- (raw change columns plus `stamp`, the ingestion time to give each row).
WITH tokens AS (
  SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
          '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS t
),
src AS (
  SELECT
    customerID AS customer_id,
    CASE WHEN list_contains(t, gender) THEN NULL ELSE gender END AS gender,
    CASE WHEN list_contains(t, SeniorCitizen) THEN NULL ELSE SeniorCitizen END AS senior,
    CASE WHEN list_contains(t, Partner) THEN NULL ELSE Partner END AS partner,
    CASE WHEN list_contains(t, Dependents) THEN NULL ELSE Dependents END AS dependents,
    CASE WHEN list_contains(t, tenure) THEN NULL ELSE tenure END AS tenure_raw,
    CASE WHEN list_contains(t, PhoneService) THEN NULL ELSE PhoneService END AS phone_service,
    CASE WHEN list_contains(t, MultipleLines) THEN NULL ELSE MultipleLines END AS multiple_lines,
    CASE WHEN list_contains(t, InternetService) THEN NULL ELSE InternetService END AS internet_service,
    CASE WHEN list_contains(t, OnlineSecurity) THEN NULL ELSE OnlineSecurity END AS online_security,
    CASE WHEN list_contains(t, OnlineBackup) THEN NULL ELSE OnlineBackup END AS online_backup,
    CASE WHEN list_contains(t, DeviceProtection) THEN NULL ELSE DeviceProtection END AS device_protection,
    CASE WHEN list_contains(t, TechSupport) THEN NULL ELSE TechSupport END AS tech_support,
    CASE WHEN list_contains(t, StreamingTV) THEN NULL ELSE StreamingTV END AS streaming_tv,
    CASE WHEN list_contains(t, StreamingMovies) THEN NULL ELSE StreamingMovies END AS streaming_movies,
    CASE WHEN list_contains(t, Contract) THEN NULL ELSE Contract END AS contract_type,
    CASE WHEN list_contains(t, PaperlessBilling) THEN NULL ELSE PaperlessBilling END AS paperless_billing,
    CASE WHEN list_contains(t, PaymentMethod) THEN NULL ELSE PaymentMethod END AS payment_method,
    CASE WHEN list_contains(t, MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS monthly_raw,
    CASE WHEN list_contains(t, TotalCharges) THEN NULL ELSE TotalCharges END AS total_raw,
    CASE WHEN list_contains(t, Churn) THEN NULL ELSE Churn END AS churn,
    stamp
  FROM winners, tokens
),
kept AS (SELECT * FROM src),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tenure_raw, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN coalesce(try_cast(regexp_extract(tenure_raw, '^([+-]?[0-9]+)', 1) AS INTEGER), 0) ELSE 0 END AS t,
    coalesce(CASE WHEN regexp_full_match(monthly_raw, '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN try_cast(monthly_raw AS DECIMAL(10,2)) END, 0)::DECIMAL(10,2) AS m,
    coalesce(CASE WHEN total_raw = ' ' THEN 0::DECIMAL(12,2)
                  WHEN regexp_full_match(total_raw, '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN try_cast(total_raw AS DECIMAL(12,2)) END, 0)::DECIMAL(12,2) AS tc
  FROM kept
)
SELECT
  customer_id,
  CASE WHEN gender IS NULL THEN NULL
       ELSE array_to_string(list_transform(regexp_extract_all(gender, '(\p{L}+|\P{L}+)', 1),
            lambda x: CASE WHEN regexp_full_match(x, '\p{L}+') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')
  END AS gender,
  CASE WHEN regexp_full_match(senior, '\+?0*1(\.0+)?') THEN TRUE
       WHEN regexp_full_match(senior, '[+-]?0+(\.0+)?') THEN FALSE END AS senior_citizen,
  CASE WHEN partner = 'Yes' THEN TRUE WHEN partner IN ('No', 'No phone service', 'No internet service') THEN FALSE END AS partner,
  CASE WHEN dependents = 'Yes' THEN TRUE WHEN dependents IN ('No', 'No phone service', 'No internet service') THEN FALSE END AS dependents,
  CASE WHEN t < 0 THEN 0 ELSE t END::INTEGER AS tenure,
  CASE WHEN phone_service = 'Yes' THEN TRUE WHEN phone_service IN ('No', 'No phone service', 'No internet service') THEN FALSE END AS phone_service,
  CASE WHEN multiple_lines = 'No phone service' THEN 'No' ELSE multiple_lines END AS multiple_lines,
  internet_service,
  CASE WHEN online_security = 'No internet service' THEN 'No' ELSE online_security END AS online_security,
  CASE WHEN online_backup = 'No internet service' THEN 'No' ELSE online_backup END AS online_backup,
  CASE WHEN device_protection = 'No internet service' THEN 'No' ELSE device_protection END AS device_protection,
  CASE WHEN tech_support = 'No internet service' THEN 'No' ELSE tech_support END AS tech_support,
  CASE WHEN streaming_tv = 'No internet service' THEN 'No' ELSE streaming_tv END AS streaming_tv,
  CASE WHEN streaming_movies = 'No internet service' THEN 'No' ELSE streaming_movies END AS streaming_movies,
  contract_type,
  CASE WHEN paperless_billing = 'Yes' THEN TRUE WHEN paperless_billing IN ('No', 'No phone service', 'No internet service') THEN FALSE END AS paperless_billing,
  payment_method,
  CASE WHEN m < 0 THEN 0 ELSE m END::DECIMAL(10,2) AS monthly_charges,
  tc AS total_charges,
  CASE WHEN t > 0
       THEN (sign(CAST(tc * 100 AS HUGEINT)) * ((2 * abs(CAST(tc * 100 AS HUGEINT)) + t) // (2 * t)) / 100)::DECIMAL(10,2)
       ELSE m END AS avg_monthly_revenue,
  CASE WHEN t BETWEEN 0 AND 12 THEN 'New' WHEN t BETWEEN 13 AND 36 THEN 'Growing'
       WHEN t BETWEEN 37 AND 100 THEN 'Loyal' ELSE 'nan' END AS customer_segment,
  CASE WHEN churn = 'Yes' THEN TRUE WHEN churn = 'No' THEN FALSE END AS churned,
  CAST(stamp AS TIMESTAMP) AS ingestion_timestamp
FROM parsed
