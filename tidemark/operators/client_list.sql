-- Clients ranked by name in code-point order, nulls last, ties by ID.
SELECT name, id AS client_id, is_active,
       ROW_NUMBER() OVER (ORDER BY name ASC NULLS LAST, id) AS position
FROM client_accounts
