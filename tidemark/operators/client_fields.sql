-- Client fields of the client table.
SELECT name, CAST(id AS VARCHAR) AS client_id, is_active FROM client_accounts
