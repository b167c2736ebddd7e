-- Per day of change: messages, messages over a day late, largest delay in whole seconds.
WITH ch AS (
  SELECT CAST(changed_at AS DATE) AS change_date, datediff('microsecond', changed_at, received_at) AS delay
  FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL)
)
SELECT change_date, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE delay > 86400000000)::BIGINT AS late_changes,
       (max(delay) // 1000000)::BIGINT AS max_delay_seconds
FROM ch GROUP BY change_date
