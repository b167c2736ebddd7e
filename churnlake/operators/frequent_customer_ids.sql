-- Keys holding at least 0.75 % of all extract rows (NULL keys ignored).
SELECT customerID AS customer_id, count(*)::BIGINT AS approx_rows
FROM subscriber_extract
WHERE customerID IS NOT NULL
GROUP BY customerID
HAVING count(*) >= (SELECT count(*) FROM subscriber_extract) * 0.0075
