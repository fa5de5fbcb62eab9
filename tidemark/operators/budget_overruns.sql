WITH days AS (
    SELECT project_id, spent_date, SUM(CAST(hours * billable_rate AS DECIMAL(38, 12))) AS billed
    FROM time_entries
    WHERE hours * billable_rate IS NOT NULL
    GROUP BY project_id, spent_date
), running AS (
    SELECT project_id, spent_date, CAST(ROUND(SUM(billed) OVER (PARTITION BY project_id ORDER BY spent_date), 2) AS DOUBLE) AS so_far
    FROM days
)
SELECT p.id AS project_id, p.budget,
       MIN(r.spent_date) FILTER (WHERE r.so_far > p.budget) AS overrun_date,
       arg_min(r.so_far, r.spent_date) FILTER (WHERE r.so_far > p.budget) AS billed_by_then,
       arg_max(r.so_far, r.spent_date) AS total_billing
FROM projects p JOIN running r ON r.project_id = p.id
WHERE p.budget IS NOT NULL
GROUP BY p.id, p.budget
HAVING MAX(r.so_far) > p.budget
