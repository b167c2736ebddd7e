-- Non-NULL raw values outside each categorical column's allowed set.
WITH long AS (
  SELECT u.column_name, u.value, u.ok, source_file, line_number
  FROM subscriber_extract,
  LATERAL (SELECT unnest([
    {'column_name': 'gender', 'value': gender, 'ok': gender IN ('Male', 'Female')},
    {'column_name': 'SeniorCitizen', 'value': SeniorCitizen, 'ok': SeniorCitizen IN ('0', '1')},
    {'column_name': 'Partner', 'value': Partner, 'ok': Partner IN ('Yes', 'No')},
    {'column_name': 'Dependents', 'value': Dependents, 'ok': Dependents IN ('Yes', 'No')},
    {'column_name': 'PhoneService', 'value': PhoneService, 'ok': PhoneService IN ('Yes', 'No')},
    {'column_name': 'MultipleLines', 'value': MultipleLines, 'ok': MultipleLines IN ('Yes', 'No', 'No phone service')},
    {'column_name': 'InternetService', 'value': InternetService, 'ok': InternetService IN ('DSL', 'Fiber optic', 'No')},
    {'column_name': 'OnlineSecurity', 'value': OnlineSecurity, 'ok': OnlineSecurity IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'OnlineBackup', 'value': OnlineBackup, 'ok': OnlineBackup IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'DeviceProtection', 'value': DeviceProtection, 'ok': DeviceProtection IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'TechSupport', 'value': TechSupport, 'ok': TechSupport IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'StreamingTV', 'value': StreamingTV, 'ok': StreamingTV IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'StreamingMovies', 'value': StreamingMovies, 'ok': StreamingMovies IN ('Yes', 'No', 'No internet service')},
    {'column_name': 'Contract', 'value': Contract, 'ok': Contract IN ('Month-to-month', 'One year', 'Two year')},
    {'column_name': 'PaperlessBilling', 'value': PaperlessBilling, 'ok': PaperlessBilling IN ('Yes', 'No')},
    {'column_name': 'PaymentMethod', 'value': PaymentMethod, 'ok': PaymentMethod IN ('Electronic check', 'Mailed check',
       'Bank transfer (automatic)', 'Credit card (automatic)')},
    {'column_name': 'Churn', 'value': Churn, 'ok': Churn IN ('Yes', 'No')}
  ], recursive := true)) u
)
SELECT column_name, value, count(*)::BIGINT AS rows,
       arg_min(source_file, (source_file, line_number)) AS first_file,
       arg_min(line_number, (source_file, line_number))::BIGINT AS first_line
FROM long
WHERE value IS NOT NULL AND NOT ok
GROUP BY column_name, value
