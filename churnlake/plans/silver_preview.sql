-- The first three staging rows by customer key.
SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST)::INTEGER AS rank, *
FROM subscriber_staging
QUALIFY rank <= 3
