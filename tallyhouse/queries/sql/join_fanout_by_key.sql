SELECT currency_code, r.date_update, current_rates,
       coalesce(t.transaction_count, 0) AS transaction_count,
       coalesce(t.transaction_count, 0) * (current_rates - 1) AS fanout_rows,
       (coalesce(amount_total, 0) * (current_rates - 1))::DECIMAL(28, 4) AS overstated_amount
FROM (SELECT currency_code, date_update, count(*) AS current_rates FROM $current_rates GROUP BY ALL) r
LEFT JOIN $daily_totals t ON currency_from = currency_code AND t.date_update = r.date_update
WHERE current_rates > 1 AND currency_code IS NOT NULL AND r.date_update IS NOT NULL
