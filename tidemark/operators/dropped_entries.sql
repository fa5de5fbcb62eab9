-- Entries that no project total includes, with the reason.
SELECT e.id, e.project_id, e.hours,
       CASE WHEN e.project_id IS NULL THEN 'no_project'
            WHEN p.id IS NULL THEN 'unknown_project'
            ELSE 'unknown_client' END AS reason
FROM time_entries e
LEFT JOIN projects p ON e.project_id = p.id
LEFT JOIN client_accounts c ON p.client_id = c.id
WHERE c.id IS NULL
