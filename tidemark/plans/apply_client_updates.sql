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
-- The client table after the plan's updates.
SELECT t.record_id, t.seq, t.in_view,
       CASE WHEN u.record_id IS NOT NULL THEN u.client_id ELSE t.client_id END AS client_id,
       CASE WHEN u.record_id IS NOT NULL THEN u.name ELSE t.name END AS name,
       CASE WHEN u.record_id IS NOT NULL THEN u.is_active ELSE t.is_active END AS is_active,
       t.notes, t.created_time
FROM target_clients t
LEFT JOIN (SELECT * FROM cplan WHERE action = 'update') u ON u.record_id = t.record_id
