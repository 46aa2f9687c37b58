SELECT min(transaction_dt)::DATE AS start_date, max(transaction_dt)::DATE AS end_date
FROM bank_transactions
