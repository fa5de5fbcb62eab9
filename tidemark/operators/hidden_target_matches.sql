WITH ckeys AS (SELECT CAST(id AS VARCHAR) AS key FROM client_accounts),
pkeys AS (
  SELECT CAST(p.id AS VARCHAR) AS key
  FROM projects p JOIN client_accounts c ON p.client_id = c.id
)
-- Hidden records whose key is in the source but on no visible record.
SELECT 'clients' AS target, t.client_id AS key, t.record_id FROM target_clients t
WHERE NOT t.in_view AND t.client_id IN (SELECT key FROM ckeys)
  AND t.client_id NOT IN (SELECT client_id FROM target_clients WHERE in_view AND client_id IS NOT NULL)
UNION ALL
SELECT 'projects', t.project_id, t.record_id FROM target_projects t
WHERE NOT t.in_view AND t.project_id IN (SELECT key FROM pkeys)
  AND t.project_id NOT IN (SELECT project_id FROM target_projects WHERE in_view AND project_id IS NOT NULL)
