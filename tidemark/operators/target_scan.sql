-- Both views as keys and record IDs.
SELECT 'clients' AS target, record_id, client_id AS key, seq FROM target_clients WHERE in_view
UNION ALL
SELECT 'projects', record_id, project_id, seq FROM target_projects WHERE in_view
