SELECT logical_date,
       (SELECT count(*) FROM prior_metrics p WHERE p.date_update = logical_date) AS removed_rows,
       count(date_update) AS refreshed_rows,
       coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
       sum(amount_usd_total)::DECIMAL(28, 4) AS amount_usd_total
FROM (
    SELECT unnest(generate_series(DATE '2024-02-05', DATE '2024-04-02', INTERVAL 1 DAY))::DATE
        AS logical_date
)
LEFT JOIN $daily_currency_metrics ON date_update = logical_date
GROUP BY logical_date
