WITH required AS (
    SELECT dag_id, logical_date, run_id,
           unnest(['load_sources_to_staging', 'build_global_metrics_mart']) AS task_id
    FROM job_runs
    WHERE logical_date BETWEEN '2024-01-01' AND '2024-03-31'
),
succeeded AS $successful_tasks
SELECT dag_id, logical_date, 'missing_date' AS gap FROM $open_days
UNION ALL BY NAME
SELECT *, 'missing_task' AS gap FROM (FROM required EXCEPT FROM succeeded)
UNION ALL BY NAME
SELECT *, 'unexpected_task' AS gap FROM (FROM succeeded EXCEPT FROM required)
