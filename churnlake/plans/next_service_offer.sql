-- The next service to offer, by comparing sets of services as lists.
WITH current AS (
  SELECT customer_id, {'device_protection': device_protection, 'online_backup': online_backup, 'online_security': online_security,
    'streaming_movies': streaming_movies, 'streaming_tv': streaming_tv, 'tech_support': tech_support} AS s
  FROM subscriber_staging WHERE churned = false AND internet_service <> 'No'
),
sets AS (
  SELECT customer_id, list_filter(['device_protection', 'online_backup', 'online_security', 'streaming_movies', 'streaming_tv', 'tech_support'],
      lambda n: map_from_entries([('device_protection', s.device_protection), ('online_backup', s.online_backup), ('online_security', s.online_security),
        ('streaming_movies', s.streaming_movies), ('streaming_tv', s.streaming_tv), ('tech_support', s.tech_support)])[n] IS NOT DISTINCT FROM 'Yes') AS taken,
    list_filter(['device_protection', 'online_backup', 'online_security', 'streaming_movies', 'streaming_tv', 'tech_support'],
      lambda n: map_from_entries([('device_protection', s.device_protection), ('online_backup', s.online_backup), ('online_security', s.online_security),
        ('streaming_movies', s.streaming_movies), ('streaming_tv', s.streaming_tv), ('tech_support', s.tech_support)])[n] IS NOT DISTINCT FROM 'No') AS free
  FROM current
),
kinds AS (SELECT taken, free, count(*) AS n FROM sets GROUP BY ALL),
options AS (SELECT taken, free, unnest(free) AS offer FROM kinds),
counted AS (
  SELECT o.taken, o.free, o.offer, sum(k.n) AS similar_customers, coalesce(sum(k.n) FILTER (list_contains(k.taken, o.offer)), 0) AS takers
  FROM options o JOIN kinds k ON list_has_all(k.taken, o.taken) GROUP BY ALL
),
best AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY taken, free ORDER BY takers DESC, offer) = 1)
SELECT customer_id, offer AS offered_service, similar_customers::BIGINT AS similar_customers, takers / similar_customers AS take_share
FROM sets JOIN best USING (taken, free)
