-- Raw keys that are missing or malformed, with their row counts and issue.
SELECT customerID AS customer_id, count(*)::BIGINT AS rows,
  CASE WHEN customerID IS NULL THEN 'missing'
       WHEN regexp_full_match(regexp_replace(customerID, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[A-Z]{5}') THEN 'whitespace'
       WHEN regexp_full_match(upper(customerID), '[0-9]{4}-[A-Z]{5}') THEN 'case'
       ELSE 'other' END AS issue
FROM subscriber_extract
WHERE customerID IS NULL OR NOT regexp_full_match(customerID, '[0-9]{4}-[A-Z]{5}')
GROUP BY customerID
