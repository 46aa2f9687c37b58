SELECT 'missing_operation_ids' AS check_name, * FROM bank_transactions WHERE operation_id IS NULL
UNION ALL
SELECT 'negative_amounts', * FROM bank_transactions WHERE amount < 0
