WITH ckeys AS (SELECT CAST(id AS VARCHAR) AS key FROM client_accounts),
pkeys AS (
  SELECT CAST(p.id AS VARCHAR) AS key
  FROM projects p JOIN client_accounts c ON p.client_id = c.id
)
-- Records whose key matches no source row.
SELECT 'clients' AS target, record_id, client_id AS key, in_view FROM target_clients
WHERE client_id IS NOT NULL AND client_id <> '' AND client_id NOT IN (SELECT key FROM ckeys)
UNION ALL
SELECT 'projects', record_id, project_id, in_view FROM target_projects
WHERE project_id IS NOT NULL AND project_id <> '' AND project_id NOT IN (SELECT key FROM pkeys)
