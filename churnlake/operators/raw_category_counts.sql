-- Rows per exact raw value of each categorical column.
WITH long AS (
  SELECT u.column_name, u.value
  FROM subscriber_extract,
  LATERAL (SELECT unnest([
    {'column_name': 'gender', 'value': gender}, {'column_name': 'SeniorCitizen', 'value': SeniorCitizen},
    {'column_name': 'Partner', 'value': Partner}, {'column_name': 'Dependents', 'value': Dependents},
    {'column_name': 'PhoneService', 'value': PhoneService}, {'column_name': 'MultipleLines', 'value': MultipleLines},
    {'column_name': 'InternetService', 'value': InternetService}, {'column_name': 'OnlineSecurity', 'value': OnlineSecurity},
    {'column_name': 'OnlineBackup', 'value': OnlineBackup}, {'column_name': 'DeviceProtection', 'value': DeviceProtection},
    {'column_name': 'TechSupport', 'value': TechSupport}, {'column_name': 'StreamingTV', 'value': StreamingTV},
    {'column_name': 'StreamingMovies', 'value': StreamingMovies}, {'column_name': 'Contract', 'value': Contract},
    {'column_name': 'PaperlessBilling', 'value': PaperlessBilling}, {'column_name': 'PaymentMethod', 'value': PaymentMethod},
    {'column_name': 'Churn', 'value': Churn}
  ], recursive := true)) u
)
SELECT column_name, value, count(*)::BIGINT AS rows FROM long GROUP BY column_name, value
