SELECT sum(amount_usd_total)::DECIMAL(28, 4) AS total_usd,
       coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
       count(DISTINCT date_update) AS active_days, count(DISTINCT currency_from) AS currencies,
       max(amount_usd_total) AS max_usd
FROM $daily_currency_metrics
