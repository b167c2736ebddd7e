-- Every raw cell that cannot be parsed or mapped, with the first failing reason.
WITH cells AS (
  SELECT source_file, line_number, u.column_name, u.raw_value, u.reason
  FROM subscriber_extract,
  LATERAL (SELECT unnest([
    {'column_name': 'customerID', 'raw_value': customerID, 'reason': CASE WHEN customerID IS NULL THEN 'missing_key' END},
    {'column_name': 'tenure', 'raw_value': tenure, 'reason':
      CASE WHEN tenure IS NULL THEN NULL
           WHEN NOT regexp_full_match(tenure, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unparseable'
           WHEN tenure LIKE '-%' AND NOT regexp_full_match(tenure, '-0+(\.0+)?') THEN 'negative'
           WHEN regexp_matches(tenure, '\.[0-9]*[1-9]') THEN 'fractional'
           WHEN try_cast(tenure AS DECIMAL(38,6)) IS NULL OR try_cast(tenure AS DECIMAL(38,6)) > 100 THEN 'out_of_range' END},
    {'column_name': 'MonthlyCharges', 'raw_value': MonthlyCharges, 'reason':
      CASE WHEN MonthlyCharges IS NULL THEN NULL
           WHEN NOT regexp_full_match(MonthlyCharges, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unparseable'
           WHEN MonthlyCharges LIKE '-%' AND NOT regexp_full_match(MonthlyCharges, '-0+(\.0+)?') THEN 'negative' END},
    {'column_name': 'TotalCharges', 'raw_value': TotalCharges, 'reason':
      CASE WHEN TotalCharges IS NULL OR TotalCharges = ' ' THEN NULL
           WHEN NOT regexp_full_match(TotalCharges, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'unparseable'
           WHEN TotalCharges LIKE '-%' AND NOT regexp_full_match(TotalCharges, '-0+(\.0+)?') THEN 'negative' END},
    {'column_name': 'SeniorCitizen', 'raw_value': SeniorCitizen, 'reason':
      CASE WHEN SeniorCitizen IS NULL OR NOT (regexp_full_match(SeniorCitizen, '\+?0*1(\.0+)?')
           OR regexp_full_match(SeniorCitizen, '[+-]?0+(\.0+)?')) THEN 'unmapped' END},
    {'column_name': 'Partner', 'raw_value': Partner, 'reason':
      CASE WHEN Partner IS NULL OR Partner NOT IN ('Yes', 'No', 'No phone service', 'No internet service') THEN 'unmapped' END},
    {'column_name': 'Dependents', 'raw_value': Dependents, 'reason':
      CASE WHEN Dependents IS NULL OR Dependents NOT IN ('Yes', 'No', 'No phone service', 'No internet service') THEN 'unmapped' END},
    {'column_name': 'PhoneService', 'raw_value': PhoneService, 'reason':
      CASE WHEN PhoneService IS NULL OR PhoneService NOT IN ('Yes', 'No', 'No phone service', 'No internet service') THEN 'unmapped' END},
    {'column_name': 'PaperlessBilling', 'raw_value': PaperlessBilling, 'reason':
      CASE WHEN PaperlessBilling IS NULL OR PaperlessBilling NOT IN ('Yes', 'No', 'No phone service', 'No internet service') THEN 'unmapped' END},
    {'column_name': 'Churn', 'raw_value': Churn, 'reason':
      CASE WHEN Churn IS NULL OR Churn NOT IN ('Yes', 'No') THEN 'unmapped' END}
  ], recursive := true)) u
)
SELECT source_file, line_number::BIGINT AS line_number, column_name, raw_value, reason
FROM cells WHERE reason IS NOT NULL
