-- Presence and position of every required CSV column in the extract's schema.
WITH req(column_name) AS (VALUES ('customerID'), ('gender'), ('SeniorCitizen'), ('Partner'), ('Dependents'),
  ('tenure'), ('PhoneService'), ('MultipleLines'), ('InternetService'), ('OnlineSecurity'), ('OnlineBackup'),
  ('DeviceProtection'), ('TechSupport'), ('StreamingTV'), ('StreamingMovies'), ('Contract'), ('PaperlessBilling'),
  ('PaymentMethod'), ('MonthlyCharges'), ('TotalCharges'), ('Churn')),
cols AS (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'subscriber_extract')
SELECT r.column_name, c.column_name IS NOT NULL AS present, c.ordinal_position::INTEGER AS position
FROM req r LEFT JOIN cols c ON c.column_name = r.column_name
