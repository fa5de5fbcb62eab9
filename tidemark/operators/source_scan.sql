-- Time entries with the declared columns, as stored.
SELECT project_id, hours, cost_rate, billable_rate FROM time_entries
