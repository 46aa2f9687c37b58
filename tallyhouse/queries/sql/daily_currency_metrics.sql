SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from,
       sum(amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(amount_usd), 4)::DECIMAL(18, 4) AS amount_usd_total,
       count(*) AS transaction_count
FROM $attach_daily_rate
WHERE transaction_dt IS NOT NULL
GROUP BY ALL
