-- Records in the view without a key.
SELECT 'clients' AS target, record_id, seq FROM target_clients
WHERE in_view AND (client_id IS NULL OR client_id = '')
UNION ALL
SELECT 'projects', record_id, seq FROM target_projects
WHERE in_view AND (project_id IS NULL OR project_id = '')
