-- The staging build of all files but the first.
WITH subscriber_extract AS (
  SELECT * FROM main.subscriber_extract WHERE source_file > (SELECT min(source_file) FROM main.subscriber_extract)
)
SELECT * FROM {{build_silver}}
