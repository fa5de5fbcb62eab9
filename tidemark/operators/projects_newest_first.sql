-- Projects ranked newest first, undated first, ties by ID.
SELECT id AS project_id, created_at,
       ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position
FROM projects
