-- The records of both sources, typed, with the names of their bad fields ('' if there are none).
WITH bound AS (
    SELECT source, file_name, line_no, line_text,
           map(list(column_name), list(value)) AS v, map(list(column_name), list(kind)) AS k
    FROM $csv_cells
    WHERE line_no IS NOT NULL AND column_name IS NOT NULL
    GROUP BY ALL
),
typed AS (
    SELECT *, v['operation_id'] AS operation_id, v['account_number_from'] AS account_number_from,
           TRY_CAST(if(k['currency_code'] = 'integer', v['currency_code'], NULL) AS INTEGER)
               AS currency_code,
           v['country'] AS country, v['status'] AS status, v['transaction_type'] AS transaction_type,
           TRY_CAST(if(k['amount'] IN ('integer', 'decimal'), v['amount'], NULL) AS DECIMAL(18, 4))
               AS amount,
           if(k['transaction_dt'] = 'timestamp', v['transaction_dt'], NULL)::TIMESTAMP
               AS transaction_dt,
           TRY_CAST(if(k['currency_code_with'] = 'integer', v['currency_code_with'], NULL) AS INTEGER)
               AS currency_code_with,
           if(k['date_update'] = 'date', v['date_update'], NULL)::DATE AS date_update,
           TRY_CAST(if(k['currency_with_div'] IN ('integer', 'decimal'), v['currency_with_div'], NULL)
               AS DECIMAL(18, 8)) AS currency_with_div,
           if(k['rate_updated_at'] = 'timestamp', v['rate_updated_at'], NULL)::TIMESTAMP
               AS rate_updated_at
    FROM bound
)
SELECT * EXCLUDE (v, k),
       CASE source WHEN 'transactions' THEN concat_ws(',',
           if(length(account_number_from) > 64, 'account_number_from', NULL),
           if(amount IS NULL, 'amount', NULL),
           if(length(country) > 64, 'country', NULL),
           if(currency_code IS NULL, 'currency_code', NULL),
           if(length(operation_id) > 64, 'operation_id', NULL),
           if(length(status) > 32, 'status', NULL),
           if(transaction_dt IS NULL AND v['transaction_dt'] IS NOT NULL, 'transaction_dt', NULL),
           if(length(transaction_type) > 64, 'transaction_type', NULL)
       ) ELSE concat_ws(',',
           if(currency_code IS NULL, 'currency_code', NULL),
           if(currency_code_with IS NULL, 'currency_code_with', NULL),
           if(currency_with_div IS NULL, 'currency_with_div', NULL),
           if(date_update IS NULL AND v['date_update'] IS NOT NULL, 'date_update', NULL),
           if(rate_updated_at IS NULL AND v['rate_updated_at'] IS NOT NULL, 'rate_updated_at', NULL)
       ) END AS bad_fields
FROM typed
