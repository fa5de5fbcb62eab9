WITH cidx AS (
  SELECT client_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_clients WHERE in_view GROUP BY client_id
)
-- Clients with a record in the view.
SELECT id, name, is_active FROM client_accounts WHERE CAST(id AS VARCHAR) IN (SELECT key FROM cidx)
