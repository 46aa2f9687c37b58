WITH marked AS (
    SELECT *, lag(logical_date) OVER (PARTITION BY dag_id ORDER BY logical_date)
                  IS DISTINCT FROM logical_date - 1 AS begins
    FROM $open_days
)
SELECT dag_id, start_date, max(logical_date) AS end_date, count(*)::INTEGER AS day_count,
       sum(runs)::BIGINT AS unsuccessful_runs
FROM (
    SELECT *, max(logical_date) FILTER (begins) OVER (PARTITION BY dag_id ORDER BY logical_date)
                  AS start_date
    FROM marked
)
GROUP BY ALL
