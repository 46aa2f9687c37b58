-- Native totals of the dated transactions per day and currency.
SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from,
       count(*) AS transaction_count, sum(amount)::DECIMAL(28, 4) AS amount_total
FROM bank_transactions
WHERE transaction_dt IS NOT NULL
GROUP BY ALL
