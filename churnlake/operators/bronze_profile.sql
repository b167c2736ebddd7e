-- Profile of the landed extract: counts, columns and the columns holding missing values.
WITH t AS (
  SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
          '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tok
), m AS (
  SELECT count(*) AS n, [
    CASE WHEN count(*) FILTER (WHERE customerID IS NULL OR list_contains(tok, customerID)) > 0 THEN 'customerID' END,
    CASE WHEN count(*) FILTER (WHERE gender IS NULL OR list_contains(tok, gender)) > 0 THEN 'gender' END,
    CASE WHEN count(*) FILTER (WHERE SeniorCitizen IS NULL OR list_contains(tok, SeniorCitizen)) > 0 THEN 'SeniorCitizen' END,
    CASE WHEN count(*) FILTER (WHERE Partner IS NULL OR list_contains(tok, Partner)) > 0 THEN 'Partner' END,
    CASE WHEN count(*) FILTER (WHERE Dependents IS NULL OR list_contains(tok, Dependents)) > 0 THEN 'Dependents' END,
    CASE WHEN count(*) FILTER (WHERE tenure IS NULL OR list_contains(tok, tenure)) > 0 THEN 'tenure' END,
    CASE WHEN count(*) FILTER (WHERE PhoneService IS NULL OR list_contains(tok, PhoneService)) > 0 THEN 'PhoneService' END,
    CASE WHEN count(*) FILTER (WHERE MultipleLines IS NULL OR list_contains(tok, MultipleLines)) > 0 THEN 'MultipleLines' END,
    CASE WHEN count(*) FILTER (WHERE InternetService IS NULL OR list_contains(tok, InternetService)) > 0 THEN 'InternetService' END,
    CASE WHEN count(*) FILTER (WHERE OnlineSecurity IS NULL OR list_contains(tok, OnlineSecurity)) > 0 THEN 'OnlineSecurity' END,
    CASE WHEN count(*) FILTER (WHERE OnlineBackup IS NULL OR list_contains(tok, OnlineBackup)) > 0 THEN 'OnlineBackup' END,
    CASE WHEN count(*) FILTER (WHERE DeviceProtection IS NULL OR list_contains(tok, DeviceProtection)) > 0 THEN 'DeviceProtection' END,
    CASE WHEN count(*) FILTER (WHERE TechSupport IS NULL OR list_contains(tok, TechSupport)) > 0 THEN 'TechSupport' END,
    CASE WHEN count(*) FILTER (WHERE StreamingTV IS NULL OR list_contains(tok, StreamingTV)) > 0 THEN 'StreamingTV' END,
    CASE WHEN count(*) FILTER (WHERE StreamingMovies IS NULL OR list_contains(tok, StreamingMovies)) > 0 THEN 'StreamingMovies' END,
    CASE WHEN count(*) FILTER (WHERE Contract IS NULL OR list_contains(tok, Contract)) > 0 THEN 'Contract' END,
    CASE WHEN count(*) FILTER (WHERE PaperlessBilling IS NULL OR list_contains(tok, PaperlessBilling)) > 0 THEN 'PaperlessBilling' END,
    CASE WHEN count(*) FILTER (WHERE PaymentMethod IS NULL OR list_contains(tok, PaymentMethod)) > 0 THEN 'PaymentMethod' END,
    CASE WHEN count(*) FILTER (WHERE MonthlyCharges IS NULL OR list_contains(tok, MonthlyCharges)) > 0 THEN 'MonthlyCharges' END,
    CASE WHEN count(*) FILTER (WHERE TotalCharges IS NULL OR list_contains(tok, TotalCharges)) > 0 THEN 'TotalCharges' END,
    CASE WHEN count(*) FILTER (WHERE Churn IS NULL OR list_contains(tok, Churn)) > 0 THEN 'Churn' END
  ] AS flagged
  FROM subscriber_extract, t
)
SELECT n::BIGINT AS row_count, 21 AS column_count,
  ['customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService', 'MultipleLines',
   'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
   'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn'] AS columns,
  len(list_filter(flagged, lambda x: x IS NOT NULL)) > 0 AS has_nulls,
  list_filter(flagged, lambda x: x IS NOT NULL) AS null_columns,
  TIMESTAMPTZ '2026-07-01 00:00:00+00' AS validation_timestamp
FROM m
