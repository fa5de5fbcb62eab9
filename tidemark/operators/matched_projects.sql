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
pidx AS (
  SELECT project_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_projects WHERE in_view GROUP BY project_id
)
-- Project totals with a record in the view.
SELECT project_id, project_name, total_cost, total_billing FROM fin
WHERE CAST(project_id AS VARCHAR) IN (SELECT key FROM pidx)
