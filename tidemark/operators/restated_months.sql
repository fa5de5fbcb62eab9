WITH versions AS (
    SELECT DISTINCT ON (id, updated_at) id, project_id, CAST(date_trunc('month', spent_date) AS DATE) AS month,
           CAST(hours * billable_rate AS DECIMAL(38, 12)) AS billing, created_at, updated_at
    FROM time_entries
), months AS (
    SELECT DISTINCT month, (month + INTERVAL 1 MONTH + INTERVAL 4 DAY) AT TIME ZONE 'UTC' AS closes FROM versions
), at_close AS (
    -- Every entry as it stood at the close of every month that one of its versions names.
    SELECT v.id, m.month AS closed, m.closes,
           COALESCE(arg_max(v.updated_at, v.updated_at) FILTER (WHERE v.updated_at < m.closes),
                    CASE WHEN arg_min(v.created_at, v.updated_at) < m.closes THEN MIN(v.updated_at) END) AS stood
    FROM versions v JOIN (SELECT DISTINCT id, month FROM versions) own ON own.id = v.id JOIN months m ON m.month = own.month
    GROUP BY v.id, m.month, m.closes
), then_sums AS (
    SELECT v.project_id, v.month, SUM(v.billing) AS billing
    FROM at_close a JOIN versions v ON v.id = a.id AND v.updated_at = a.stood AND v.month = a.closed GROUP BY ALL
), now_sums AS (
    SELECT v.project_id, v.month, SUM(v.billing) AS billing, COUNT(*) FILTER (WHERE a.stood IS NULL) AS late_entries
    FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) v
    JOIN at_close a ON a.id = v.id AND a.closed = v.month GROUP BY v.project_id, v.month
)
SELECT COALESCE(t.project_id, n.project_id) AS project_id, COALESCE(t.month, n.month) AS month,
       CAST(ROUND(t.billing, 2) AS DOUBLE) AS billing_at_close, CAST(ROUND(n.billing, 2) AS DOUBLE) AS billing_now,
       COALESCE(n.late_entries, 0) AS late_entries
FROM then_sums t FULL JOIN now_sums n ON n.project_id = t.project_id AND n.month = t.month
WHERE COALESCE(t.project_id, n.project_id) IS NOT NULL AND ROUND(t.billing, 2) IS DISTINCT FROM ROUND(n.billing, 2)
