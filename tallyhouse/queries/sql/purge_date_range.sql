SELECT table_name, date_update, count(*) AS row_count, sum(amount)::DECIMAL(28, 4) AS amount_total
FROM (
    SELECT 'transactions' AS table_name, transaction_dt::DATE AS date_update, amount
    FROM bank_transactions
    UNION ALL
    SELECT 'global_metrics', date_update, amount_total FROM prior_metrics
)
WHERE (date_update BETWEEN '2024-01-10' AND '2024-01-31') IS NOT TRUE
GROUP BY ALL
