SELECT account_number_from, window_start, count(*) AS transaction_count,
       count(*) FILTER (status = 'declined') AS declined_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, transaction_dt) - to_minutes(unnest([0, 5]))
                  AS window_start
    FROM bank_transactions
    WHERE account_number_from IS NOT NULL AND transaction_dt IS NOT NULL
)
GROUP BY ALL
HAVING transaction_count >= 5
