WITH source AS (
    SELECT 'clients' AS target, CAST(id AS VARCHAR) AS source_key FROM client_accounts
    UNION
    SELECT 'projects', CAST(id AS VARCHAR) FROM projects WHERE client_id IN (SELECT id FROM client_accounts)
), stored AS (
    SELECT 'clients' AS target, record_id, seq, client_id AS key FROM target_clients WHERE in_view
    UNION ALL
    SELECT 'projects', record_id, seq, project_id FROM target_projects WHERE in_view
), cleaned AS (
    SELECT *, regexp_replace(regexp_replace(trim(key, ' '), '\.0$', ''), '^0+([0-9])', '\1') AS source_key FROM stored
), listed AS (
    SELECT * FROM cleaned
    WHERE (target, source_key) IN (SELECT (target, source_key) FROM source)
      AND (target, key) NOT IN (SELECT (target, source_key) FROM source)
)
SELECT target, record_id, key, source_key,
       NOT EXISTS (SELECT 1 FROM stored s WHERE s.target = l.target AND s.key = l.source_key)
       AND seq = MAX(seq) OVER (PARTITION BY target, source_key) AS repaired
FROM listed l
