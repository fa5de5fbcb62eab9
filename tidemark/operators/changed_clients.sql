WITH cidx AS (
  SELECT client_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_clients WHERE in_view GROUP BY client_id
),
cplan AS (
  SELECT cl.client_id,
         CASE WHEN i.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
         i.record_id, cl.name, cl.is_active, cl.position
  FROM (
    SELECT name, CAST(id AS VARCHAR) AS client_id, is_active,
           ROW_NUMBER() OVER (ORDER BY name ASC NULLS LAST, id) AS position
    FROM client_accounts
  ) cl
  LEFT JOIN cidx i ON i.key = cl.client_id
)
-- Client updates that change a managed field, and which fields.
SELECT client_id, record_id, changed FROM (
  SELECT p.client_id, p.record_id,
         list_filter([
           CASE WHEN p.name IS DISTINCT FROM t.name THEN 'Name' END,
           CASE WHEN p.client_id IS DISTINCT FROM t.client_id THEN 'client_id' END,
           CASE WHEN p.is_active IS DISTINCT FROM t.is_active THEN 'Is Active?' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM cplan p JOIN target_clients t ON t.record_id = p.record_id
  WHERE p.action = 'update'
) d WHERE len(changed) > 0
