WITH sums AS (
  SELECT project_id, SUM(hours * cost_rate) AS total_cost, SUM(hours * billable_rate) AS total_billing
  FROM time_entries
  GROUP BY project_id
)
-- Unrounded sums per project with a known client.
SELECT p.name AS project_name, p.id AS project_id, p.is_active, c.name AS client_name,
       c.id AS client_id, p.created_at, s.total_cost, s.total_billing
FROM projects p
JOIN client_accounts c ON p.client_id = c.id
LEFT JOIN sums s ON s.project_id = p.id
