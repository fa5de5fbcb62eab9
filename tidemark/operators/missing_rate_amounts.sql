WITH rates AS (
    SELECT user_id, spent_date, MAX(cost_rate) AS rate FROM time_entries WHERE cost_rate IS NOT NULL GROUP BY ALL
), lacking AS (
    SELECT e.*, p.hourly_rate, cost_rate IS NULL AS no_cost, e.is_billable AND billable_rate IS NULL AS no_billing,
           COALESCE((SELECT arg_max(r.rate, r.spent_date) FROM rates r WHERE r.user_id = e.user_id AND r.spent_date <= e.spent_date),
                    (SELECT arg_min(r.rate, r.spent_date) FROM rates r WHERE r.user_id = e.user_id AND r.spent_date > e.spent_date)) AS rate
    FROM time_entries e JOIN projects p ON p.id = e.project_id JOIN client_accounts c ON c.id = p.client_id
    WHERE hours IS NOT NULL AND (cost_rate IS NULL OR (e.is_billable AND billable_rate IS NULL))
)
SELECT project_id,
       CAST(ROUND(SUM(CAST(hours * rate AS DECIMAL(38, 12))) FILTER (WHERE no_cost), 2) AS DOUBLE) AS missing_cost,
       CAST(ROUND(SUM(CAST(hours * hourly_rate AS DECIMAL(38, 12))) FILTER (WHERE no_billing), 2) AS DOUBLE) AS missing_billing,
       COUNT(*) FILTER (WHERE (no_cost AND rate IS NULL) OR (no_billing AND hourly_rate IS NULL)) AS without_estimate
FROM lacking GROUP BY project_id
