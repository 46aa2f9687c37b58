-- The tasks that succeeded in a run of the quarter.
SELECT DISTINCT dag_id, logical_date, run_id, task_id
FROM job_runs JOIN task_attempts a USING (dag_id, run_id)
WHERE a.state = 'success' AND logical_date BETWEEN '2024-01-01' AND '2024-03-31'
