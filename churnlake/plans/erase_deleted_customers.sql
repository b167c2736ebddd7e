-- Everyone whose last change is a delete, with the rows that go from each table.
WITH changes AS (
  SELECT nullif(translate(regexp_replace(customerID, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS p, * FROM subscriber_changes
),
extract_keys AS (
  SELECT nullif(translate(regexp_replace(customerID, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS p FROM subscriber_extract
),
staging_keys AS (
  SELECT nullif(translate(regexp_replace(customer_id, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS p FROM subscriber_staging
),
last AS (SELECT * FROM changes WHERE changed_at IS NOT NULL AND p IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY p ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT p AS customer_key, changed_at AS deleted_at,
  (SELECT count(*) FROM extract_keys e WHERE e.p = last.p) AS extract_rows,
  (SELECT count(*) FROM staging_keys s WHERE s.p = last.p) AS staging_rows,
  (SELECT count(*) FROM changes c WHERE c.p = last.p AND c.op <> 'delete') AS change_rows
FROM last WHERE op = 'delete'
