WITH days AS (
    SELECT date_update, currency_from, round(sum(usd), 4)::DECIMAL(28, 4) AS usd
    FROM $usd_valued_transactions
    WHERE date_update IS NOT NULL AND currency_from IS NOT NULL
    GROUP BY ALL
)
SELECT d.date_update, d.currency_from, d.usd AS amount_usd_total,
       (d.usd - sum(e.usd) FILTER (e.date_update = d.date_update - 1))::DECIMAL(28, 4) AS day_change,
       sum(e.usd) FILTER (e.date_update > d.date_update - 7)::DECIMAL(28, 4) AS usd_7_days,
       sum(e.usd) FILTER (e.date_update >= date_trunc('month', d.date_update))::DECIMAL(28, 4)
           AS usd_month_to_date
FROM days d
JOIN days e ON e.currency_from = d.currency_from AND e.date_update <= d.date_update
GROUP BY d.date_update, d.currency_from, d.usd
