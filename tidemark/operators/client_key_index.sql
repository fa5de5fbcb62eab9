WITH cidx AS (
  SELECT client_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_clients WHERE in_view GROUP BY client_id
)
-- The current record per client key.
SELECT key, record_id, records FROM cidx
