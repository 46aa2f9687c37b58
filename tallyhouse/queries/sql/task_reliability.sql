WITH finals AS (
    SELECT *, count(*) OVER run AS attempts,
           if(state = 'success', floor((epoch_us(ended_at) - epoch_us(started_at)) / 1e6), NULL)::BIGINT
               AS duration
    FROM task_attempts
    WINDOW run AS (PARTITION BY dag_id, task_id, run_id)
    QUALIFY try_number = max(try_number) OVER run
)
SELECT dag_id, task_id, count(*) AS run_count, sum(attempts)::BIGINT AS attempt_count,
       count(*) FILTER (attempts > 1) AS retried_runs,
       count(*) FILTER (state = 'success') AS succeeded_runs,
       list(duration ORDER BY duration NULLS LAST)[(count(duration) + 1) // 2] AS median_seconds,
       max(duration) AS max_seconds
FROM finals
GROUP BY dag_id, task_id
