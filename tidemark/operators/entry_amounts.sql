-- Per entry: cost and billing amounts, null when a factor is null.
SELECT project_id, hours * cost_rate AS total_cost, hours * billable_rate AS total_billing
FROM time_entries
