-- Projects joined to their owning client.
SELECT p.id AS project_id, p.name AS project_name, p.is_active, p.created_at,
       c.id AS client_id, c.name AS client_name
FROM projects p JOIN client_accounts c ON p.client_id = c.id
