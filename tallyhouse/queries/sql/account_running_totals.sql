SELECT operation_id, account_number_from, currency_code, transaction_dt, amount,
       sum(coalesce(amount, 0)) OVER so_far::DECIMAL(28, 4) AS running_total,
       sum(coalesce(amount, 0)) OVER last_day::DECIMAL(28, 4) AS amount_24h,
       count(*) OVER last_day AS count_24h
FROM bank_transactions
WHERE account_number_from IS NOT NULL AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
WINDOW so_far AS (PARTITION BY account_number_from, currency_code ORDER BY transaction_dt),
       last_day AS (
           PARTITION BY account_number_from, currency_code ORDER BY epoch_us(transaction_dt)
           RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
       )
