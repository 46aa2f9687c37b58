-- Every transaction with its day's current USD rate and its exact USD value.
SELECT t.*, t.transaction_dt::DATE AS date_update, t.currency_code AS currency_from,
       r.source_row_number, r.currency_with_div AS usd_rate,
       t.amount::DECIMAL(28, 4) * r.currency_with_div AS usd
FROM bank_transactions t
LEFT JOIN $current_rates r
    ON r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
    AND r.currency_code_with = 840
