-- Moves between contract types over the change period.
WITH ups AS (
  SELECT customerID AS k, 1 AS seq, changed_at AS ts, change_id AS id, Contract AS contract
  FROM (SELECT DISTINCT * FROM subscriber_changes WHERE changed_at IS NOT NULL) WHERE op = 'upsert'
),
ev AS (
  SELECT customer_id AS k, 0 AS seq, NULL::TIMESTAMP AS ts, NULL::BIGINT AS id, contract_type AS contract
  FROM subscriber_staging
  UNION ALL SELECT * FROM ups
),
steps AS (
  SELECT seq, contract,
         lag(contract) OVER w AS prev_contract,
         lag(seq) OVER w AS prev_seq
  FROM ev
  WINDOW w AS (PARTITION BY k ORDER BY seq, ts, id)
)
SELECT prev_contract AS from_contract, contract AS to_contract, count(*)::BIGINT AS transitions
FROM steps
WHERE seq = 1 AND prev_seq IS NOT NULL AND prev_contract IS DISTINCT FROM contract
GROUP BY prev_contract, contract
