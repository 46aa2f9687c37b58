WITH days AS (
    SELECT received_at::DATE AS received_day, count(*) AS change_count,
           count(*) FILTER (transaction_dt::DATE < received_at::DATE) AS late_count,
           min(transaction_dt)::DATE AS oldest_day,
           list_sort(list(floor((epoch_us(received_at) - epoch_us(transaction_dt)) / 1e6)::BIGINT))
               AS lags
    FROM (SELECT DISTINCT * FROM transaction_changes)
    WHERE NOT withdrawn AND transaction_dt IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[ceil(0.5 * change_count)::BIGINT] AS median_lag_seconds,
       lags[ceil(0.95 * change_count)::BIGINT] AS p95_lag_seconds, lags[-1] AS max_lag_seconds
FROM days
