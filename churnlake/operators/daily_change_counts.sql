-- Changes and distinct customers changed per day of change and op.
SELECT CAST(changed_at AS DATE) AS change_date, op, count(*)::BIGINT AS changes,
       count(DISTINCT customerID)::BIGINT AS customers
FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL)
GROUP BY CAST(changed_at AS DATE), op
