SELECT id, project_id, user_id, task_id, spent_date, hours, cost_rate, billable_rate,
       is_billable, is_locked, notes, created_at, updated_at
FROM time_entries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
