WITH daily AS (
    SELECT id, project_id, hours * cost_rate AS cost, hours * billable_rate AS billing,
           CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS run_date
    FROM time_entries
    QUALIFY row_number() OVER (PARTITION BY id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) ORDER BY updated_at DESC) = 1
), spans AS (
    SELECT *, lead(run_date) OVER (PARTITION BY id ORDER BY run_date) AS replaced FROM daily
), touched AS (
    SELECT project_id, run_date, id FROM spans
    UNION
    SELECT project_id, replaced, id FROM spans WHERE replaced IS NOT NULL
), runs AS (
    SELECT project_id, run_date, COUNT(*) AS changed_entries FROM touched GROUP BY ALL
)
SELECT r.project_id, r.run_date,
       CAST(ROUND(SUM(CAST(s.cost AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_cost,
       CAST(ROUND(SUM(CAST(s.billing AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total_billing,
       r.changed_entries
FROM runs r
JOIN projects p ON p.id = r.project_id
JOIN client_accounts c ON c.id = p.client_id
LEFT JOIN spans s ON s.project_id = r.project_id AND s.run_date <= r.run_date AND (s.replaced IS NULL OR s.replaced > r.run_date)
GROUP BY r.project_id, r.run_date, r.changed_entries
