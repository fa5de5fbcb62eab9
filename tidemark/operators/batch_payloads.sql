WITH sums AS (
  SELECT project_id, SUM(hours * cost_rate) AS total_cost, SUM(hours * billable_rate) AS total_billing
  FROM time_entries
  GROUP BY project_id
),
fin AS (
  SELECT p.name AS project_name, p.id AS project_id, p.is_active, c.name AS client_name,
         c.id AS client_id, p.created_at,
         CAST(ROUND(CAST(printf('%.14e', s.total_cost) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost,
         CAST(ROUND(CAST(printf('%.14e', s.total_billing) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_billing
  FROM projects p
  JOIN client_accounts c ON p.client_id = c.id
  LEFT JOIN sums s ON s.project_id = p.id
),
pfin AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, project_id) AS position
  FROM fin
),
cidx AS (
  SELECT client_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_clients WHERE in_view GROUP BY client_id
),
pidx AS (
  SELECT project_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_projects WHERE in_view GROUP BY project_id
),
cplan AS (
  SELECT cl.client_id,
         CASE WHEN i.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
         i.record_id, cl.name, cl.is_active, cl.position
  FROM (
    SELECT name, CAST(id AS VARCHAR) AS client_id, is_active,
           ROW_NUMBER() OVER (ORDER BY name ASC NULLS LAST, id) AS position
    FROM client_accounts
  ) cl
  LEFT JOIN cidx i ON i.key = cl.client_id
),
pplan AS (
  SELECT CAST(f.project_id AS VARCHAR) AS project_id,
         CASE WHEN pi.record_id IS NULL THEN 'create' ELSE 'update' END AS action,
         pi.record_id, f.project_name, list_value(ci.record_id) AS client_link, f.is_active,
         CAST(f.client_id AS VARCHAR) AS client_id, f.total_cost, f.total_billing, f.position
  FROM pfin f
  LEFT JOIN pidx pi ON pi.key = CAST(f.project_id AS VARCHAR)
  LEFT JOIN cidx ci ON ci.key = CAST(f.client_id AS VARCHAR)
),
changes AS (
  SELECT target, action, key, payload,
         ROW_NUMBER() OVER (PARTITION BY target, action ORDER BY position) AS rank
  FROM (
    SELECT 'clients' AS target, action, client_id AS key, position,
           CASE WHEN action = 'update'
                THEN json_object('id', record_id, 'fields', json_object(
                       'Name', name, 'client_id', client_id, 'Is Active?', is_active))
                ELSE json_object('fields', json_object(
                       'Name', name, 'client_id', client_id, 'Is Active?', is_active))
           END::VARCHAR AS payload
    FROM cplan
    UNION ALL
    SELECT 'projects', action, project_id, position,
           CASE WHEN action = 'update'
                THEN json_object('id', record_id, 'fields', json_object(
                       'Project Name', project_name, 'Client Name', client_link,
                       'Is Active?', is_active, 'client_id', client_id,
                       'total_cost', total_cost, 'total_billing', total_billing))
                ELSE json_object('fields', json_object(
                       'project_id', project_id, 'Project Name', project_name,
                       'Client Name', client_link, 'Is Active?', is_active,
                       'client_id', client_id, 'total_cost', total_cost,
                       'total_billing', total_billing))
           END::VARCHAR
    FROM pplan
  ) u
)
-- The request body of each batch: a JSON array of its documents in order.
SELECT target, action, (rank - 1) // 10 + 1 AS batch_no,
       '[' || string_agg(payload, ',' ORDER BY rank) || ']' AS records
FROM changes
GROUP BY target, action, (rank - 1) // 10 + 1
