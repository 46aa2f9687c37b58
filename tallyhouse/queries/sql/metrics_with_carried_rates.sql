WITH usable AS (
    SELECT * FROM $current_rates WHERE currency_code_with = 840 AND currency_with_div > 0
)
SELECT t.transaction_dt::DATE AS date_update, t.currency_code AS currency_from,
       sum(amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(amount::DECIMAL(28, 4) * currency_with_div), 4)::DECIMAL(18, 4) AS amount_usd_total,
       count(*) AS transaction_count, r.date_update AS rate_date, r.currency_with_div AS usd_rate,
       (t.transaction_dt::DATE - r.date_update)::INTEGER AS rate_age_days
FROM bank_transactions t
ASOF LEFT JOIN usable r
    ON r.currency_code = t.currency_code AND t.transaction_dt::DATE >= r.date_update
WHERE t.transaction_dt IS NOT NULL
GROUP BY ALL
