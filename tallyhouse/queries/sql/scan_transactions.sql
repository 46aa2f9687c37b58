SELECT file_name, line_no, operation_id, account_number_from, currency_code, country, status,
       transaction_type, amount, transaction_dt
FROM $csv_records
WHERE source = 'transactions' AND bad_fields = ''
