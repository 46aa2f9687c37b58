SELECT file_name, count(*) FILTER (bad_fields = '') AS loaded_rows,
       count(*) FILTER (bad_fields <> '') AS malformed_rows,
       sum(amount) FILTER (bad_fields = '')::DECIMAL(28, 4) AS amount_total,
       min(transaction_dt) FILTER (bad_fields = '') AS first_dt,
       max(transaction_dt) FILTER (bad_fields = '') AS last_dt
FROM $csv_records
WHERE source = 'transactions'
GROUP BY file_name
