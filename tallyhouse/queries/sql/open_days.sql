-- Each job's days of the quarter without a successful run, and how many runs tried.
SELECT dag_id, logical_date, count(run_id) AS runs
FROM (
    SELECT dag_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
               AS logical_date
    FROM (SELECT DISTINCT dag_id FROM job_runs)
)
LEFT JOIN job_runs USING (dag_id, logical_date)
GROUP BY dag_id, logical_date
HAVING count(*) FILTER (state = 'success') = 0
