-- Projects whose client is null or unknown, with their entry counts.
SELECT p.id AS project_id, p.client_id,
       CASE WHEN p.client_id IS NULL THEN 'no_client' ELSE 'unknown_client' END AS reason,
       (SELECT COUNT(*) FROM time_entries e WHERE e.project_id = p.id) AS entry_rows
FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM client_accounts c WHERE c.id = p.client_id)
