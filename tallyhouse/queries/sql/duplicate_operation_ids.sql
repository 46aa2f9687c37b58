SELECT operation_id, count(*) AS rows_at_grain, count(DISTINCT t) AS distinct_rows,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM bank_transactions t
WHERE operation_id IS NOT NULL
GROUP BY operation_id
HAVING rows_at_grain > 1
