SELECT t.date_update, currency_from, first_rate, current_rate, transaction_count, amount_total,
       round(amount_total * (current_rate - first_rate), 4)::DECIMAL(28, 4) AS usd_change
FROM $daily_totals t
JOIN $rate_revision_summary r ON r.currency_code = currency_from AND r.date_update = t.date_update
WHERE currency_code_with = 840 AND first_rate IS DISTINCT FROM current_rate
