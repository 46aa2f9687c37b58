SELECT * EXCLUDE (change_id, received_at, withdrawn), change_id
FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY change_id DESC) = 1 AND NOT withdrawn
