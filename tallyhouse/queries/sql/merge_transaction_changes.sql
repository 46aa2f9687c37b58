SELECT * FROM bank_transactions ANTI JOIN transaction_changes USING (operation_id)
UNION ALL BY NAME
SELECT * FROM $stream_apply_changes
