WITH quotes AS (
    SELECT date_update, currency_code AS currency_from, count(*) AS n,
           sum(currency_with_div) AS summed_rate
    FROM $current_rates
    GROUP BY ALL
),
compared AS (
    SELECT m.*, n, summed_rate, (amount_total::DECIMAL(28, 4) * 10000)::HUGEINT AS units,
           (sign(units) * ((2 * abs(units) + n) // (2 * n)))::DECIMAL(24, 0) * 0.0001 AS native
    FROM prior_metrics m
    LEFT JOIN quotes USING (date_update, currency_from)
)
SELECT * EXCLUDE (n, summed_rate, units, native),
       round(native * summed_rate, 4)::DECIMAL(28, 4) AS expected_usd_total,
       (expected_usd_total - coalesce(amount_usd_total, 0))::DECIMAL(28, 4) AS usd_gap,
       CASE
           WHEN n IS NULL THEN 'no_rate_held'
           WHEN summed_rate IS NULL THEN 'rate_withdrawn'
           WHEN amount_total IS NULL THEN 'no_amount'
           WHEN amount_usd_total IS NULL THEN 'rate_arrived'
           ELSE 'rate_differs'
       END AS reason
FROM compared
WHERE amount_usd_total IS DISTINCT FROM round(native * summed_rate, 4)
