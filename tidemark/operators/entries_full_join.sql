-- Full outer join of entry amounts and projects on the project ID.
SELECT e.project_id AS entry_project_id, e.total_cost, e.total_billing,
       p.id, p.name, p.is_active, p.client_id, p.created_at
FROM (SELECT project_id, hours * cost_rate AS total_cost, hours * billable_rate AS total_billing
      FROM time_entries) e
FULL OUTER JOIN projects p ON e.project_id = p.id
