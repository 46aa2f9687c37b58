SELECT dag_id, successful_tasks, gaps, gaps = 0 AS complete
FROM (
    SELECT dag_id,
           (SELECT count(*) FROM $successful_tasks s WHERE s.dag_id = j.dag_id) AS successful_tasks,
           (SELECT count(*) FROM $audit_run_completeness g WHERE g.dag_id = j.dag_id) AS gaps
    FROM (SELECT DISTINCT dag_id FROM job_runs) j
)
