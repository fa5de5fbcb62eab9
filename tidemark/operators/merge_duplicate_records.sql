WITH stored AS (
    SELECT 'clients' AS target, client_id AS key, record_id, seq, notes FROM target_clients WHERE in_view AND client_id <> ''
    UNION ALL
    SELECT 'projects', project_id, record_id, seq, notes FROM target_projects WHERE in_view AND project_id <> ''
), grouped AS (
    SELECT target, key, arg_max(record_id, seq) AS record_id, list(record_id ORDER BY seq) AS records
    FROM stored GROUP BY target, key HAVING COUNT(*) > 1
), noted AS (
    SELECT target, key, string_agg(notes, chr(10) ORDER BY first_seq) AS notes
    FROM (SELECT target, key, notes, MIN(seq) AS first_seq FROM stored WHERE notes <> '' GROUP BY target, key, notes)
    GROUP BY target, key
)
SELECT g.target, g.key, g.record_id, g.records[1 : len(g.records) - 1] AS merged, n.notes
FROM grouped g LEFT JOIN noted n ON n.target = g.target AND n.key = g.key
