-- Clients ranked by name under the root Unicode collation (ICU; English adds no tailoring),
-- nulls last, names equal under the collation by ID.
SELECT name, id AS client_id, is_active,
       ROW_NUMBER() OVER (ORDER BY name COLLATE en ASC NULLS LAST, id) AS position
FROM client_accounts
