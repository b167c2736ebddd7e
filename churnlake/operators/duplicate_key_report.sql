-- Keys delivered more than once: copies, files, the kept copy and whether copies differ.
WITH keyed AS (
  SELECT customerID AS k,
         * EXCLUDE (customerID)
  FROM subscriber_extract
)
SELECT k AS customer_id, count(*)::BIGINT AS row_count, count(DISTINCT source_file)::BIGINT AS file_count,
  arg_min(source_file, (source_file, line_number)) AS kept_file,
  arg_min(line_number, (source_file, line_number))::BIGINT AS kept_line,
  count(DISTINCT (gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService,
        OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract,
        PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn)) > 1 AS conflicting
FROM keyed
GROUP BY k
HAVING count(*) >= 2
