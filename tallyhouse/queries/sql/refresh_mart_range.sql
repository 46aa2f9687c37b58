SELECT * FROM $daily_currency_metrics WHERE date_update BETWEEN '2024-02-01' AND '2024-02-29'
UNION ALL BY NAME
SELECT * FROM prior_metrics
WHERE (date_update BETWEEN '2024-02-01' AND '2024-02-29') IS NOT TRUE
    OR NOT EXISTS (FROM bank_transactions WHERE transaction_dt IS NOT NULL)
