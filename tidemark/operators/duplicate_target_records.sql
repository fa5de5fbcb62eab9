-- Records in the view that lose their key to a later record.
WITH v AS (
  SELECT 'clients' AS target, client_id AS key, record_id, seq FROM target_clients
  WHERE in_view AND client_id IS NOT NULL AND client_id <> ''
  UNION ALL
  SELECT 'projects', project_id, record_id, seq FROM target_projects
  WHERE in_view AND project_id IS NOT NULL AND project_id <> ''
), top AS (
  SELECT target, key, max(seq) AS top_seq, arg_max(record_id, seq) AS winner_record_id
  FROM v GROUP BY target, key
)
SELECT v.target, v.key, v.record_id, v.seq, top.winner_record_id
FROM v JOIN top ON v.target = top.target AND v.key = top.key
WHERE v.seq < top.top_seq
