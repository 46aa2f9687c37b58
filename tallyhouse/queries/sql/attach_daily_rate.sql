SELECT t.operation_id, t.currency_code, t.transaction_dt, t.amount,
       r.source_row_number, r.currency_code_with, r.currency_with_div,
       (t.amount::DECIMAL(28, 4) * r.currency_with_div)::DECIMAL(37, 12) AS amount_usd
FROM bank_transactions t
LEFT JOIN $current_rates r
    ON r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
