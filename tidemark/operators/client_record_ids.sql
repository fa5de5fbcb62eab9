WITH cidx AS (
  SELECT client_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_clients WHERE in_view GROUP BY client_id
)
-- Each client's current record, or null.
SELECT c.id AS client_id, i.record_id
FROM client_accounts c LEFT JOIN cidx i ON i.key = CAST(c.id AS VARCHAR)
