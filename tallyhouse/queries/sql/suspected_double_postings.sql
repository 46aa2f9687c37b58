SELECT *, lag(operation_id) OVER w AS previous_operation_id, lag(transaction_dt) OVER w AS previous_dt
FROM (
    SELECT DISTINCT operation_id, account_number_from, currency_code, amount, transaction_dt
    FROM bank_transactions
)
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (
    PARTITION BY account_number_from, currency_code, amount ORDER BY transaction_dt, operation_id
)
QUALIFY previous_operation_id <> operation_id AND transaction_dt <= previous_dt + INTERVAL 60 SECOND
