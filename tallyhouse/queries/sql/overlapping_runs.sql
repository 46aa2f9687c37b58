SELECT r.dag_id, r.run_id, r.started_at, count(*) AS active_runs,
       first(e.run_id ORDER BY e.started_at, e.run_id) AS oldest_active_run_id
FROM job_runs r
JOIN job_runs e ON e.dag_id = r.dag_id
WHERE (e.started_at < r.started_at OR (e.started_at = r.started_at AND e.run_id < r.run_id))
  AND (e.ended_at IS NULL OR e.ended_at > r.started_at)
GROUP BY ALL
