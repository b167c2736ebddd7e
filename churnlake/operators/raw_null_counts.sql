-- Missing cells per raw CSV column, for columns that have any.
WITH long AS (
  SELECT u.column_name, u.value
  FROM subscriber_extract,
  LATERAL (SELECT unnest([
    {'column_name': 'customerID', 'value': customerID}, {'column_name': 'gender', 'value': gender},
    {'column_name': 'SeniorCitizen', 'value': SeniorCitizen}, {'column_name': 'Partner', 'value': Partner},
    {'column_name': 'Dependents', 'value': Dependents}, {'column_name': 'tenure', 'value': tenure},
    {'column_name': 'PhoneService', 'value': PhoneService}, {'column_name': 'MultipleLines', 'value': MultipleLines},
    {'column_name': 'InternetService', 'value': InternetService}, {'column_name': 'OnlineSecurity', 'value': OnlineSecurity},
    {'column_name': 'OnlineBackup', 'value': OnlineBackup}, {'column_name': 'DeviceProtection', 'value': DeviceProtection},
    {'column_name': 'TechSupport', 'value': TechSupport}, {'column_name': 'StreamingTV', 'value': StreamingTV},
    {'column_name': 'StreamingMovies', 'value': StreamingMovies}, {'column_name': 'Contract', 'value': Contract},
    {'column_name': 'PaperlessBilling', 'value': PaperlessBilling}, {'column_name': 'PaymentMethod', 'value': PaymentMethod},
    {'column_name': 'MonthlyCharges', 'value': MonthlyCharges}, {'column_name': 'TotalCharges', 'value': TotalCharges},
    {'column_name': 'Churn', 'value': Churn}
  ], recursive := true)) u
)
SELECT column_name, count(*)::BIGINT AS null_count
FROM long
WHERE value IS NULL OR value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                                 '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY column_name
