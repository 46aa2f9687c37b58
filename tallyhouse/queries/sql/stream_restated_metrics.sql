SELECT date_update, currency_from, sum(amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(usd), 4)::DECIMAL(18, 4) AS amount_usd_total, count(*) AS transaction_count,
       source_row_number
FROM $usd_valued_transactions
WHERE date_update IS NOT NULL
GROUP BY ALL
