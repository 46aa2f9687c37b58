SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from,
       count(*) AS transaction_count, count(DISTINCT account_number_from) AS active_accounts,
       count(DISTINCT account_number_from) FILTER (first_dt::DATE = transaction_dt::DATE)
           AS new_accounts,
       count(*) / count(DISTINCT account_number_from) AS transactions_per_account
FROM (
    SELECT *, min(transaction_dt) OVER (PARTITION BY account_number_from) AS first_dt
    FROM bank_transactions
    WHERE transaction_dt IS NOT NULL AND account_number_from IS NOT NULL
)
GROUP BY ALL
