WITH delivered AS (
    SELECT dag_id, logical_date, min(ended_at)::DATE > logical_date + 1 AS late
    FROM job_runs
    WHERE state = 'success'
    GROUP BY dag_id, logical_date
)
SELECT dag_id, max(logical_date) AS last_success_date,
       ((SELECT max(logical_date) FROM job_runs) - max(logical_date))::INTEGER AS days_behind,
       count(logical_date) AS successful_days, count(*) FILTER (late) AS late_days
FROM (SELECT DISTINCT dag_id FROM job_runs)
LEFT JOIN delivered USING (dag_id)
GROUP BY dag_id
