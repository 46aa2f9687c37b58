SELECT t.date_update, currency_from,
       CASE WHEN currency_from IS NULL THEN 'no_currency'
            WHEN count(r.source_row_number) = 0 THEN 'no_rate'
            WHEN count(*) FILTER (currency_code_with = 840) = 0 THEN 'other_quote_only'
            ELSE 'unusable_rate' END AS reason,
       transaction_count, amount_total
FROM $daily_totals t
LEFT JOIN $current_rates r ON r.currency_code = currency_from AND r.date_update = t.date_update
GROUP BY t.date_update, currency_from, transaction_count, amount_total
HAVING count(*) FILTER (currency_code_with = 840 AND currency_with_div > 0) = 0
