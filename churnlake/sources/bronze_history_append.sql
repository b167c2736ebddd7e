-- The dated bronze history after landing the whole extract twice: one copy of each row.
SELECT *, CAST(strptime(regexp_extract(source_file, '_([0-9]{8})_[^/]*$', 1), '%Y%m%d') AS DATE) AS delivery_date
FROM subscriber_extract
