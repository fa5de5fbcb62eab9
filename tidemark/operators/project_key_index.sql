WITH pidx AS (
  SELECT project_id AS key, arg_max(record_id, seq) AS record_id, COUNT(*) AS records
  FROM target_projects WHERE in_view GROUP BY project_id
)
-- The current record per project key.
SELECT key, record_id, records FROM pidx
