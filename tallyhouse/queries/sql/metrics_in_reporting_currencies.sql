SELECT t.date_update, currency_from, sum(amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(usd), 4)::DECIMAL(18, 4) AS amount_usd_total, count(*) AS transaction_count,
       sum(usd)::DOUBLE / nullif(max(e.currency_with_div), 0)::DOUBLE AS amount_eur_total
FROM $usd_valued_transactions t
LEFT JOIN $current_rates e
    ON e.date_update = t.date_update AND e.currency_code = 978 AND e.currency_code_with = 840
WHERE t.date_update IS NOT NULL
GROUP BY ALL
