SELECT grain, period_start, grouping(currency_from) = 1 AS all_currencies, currency_from,
       count(*) AS transaction_count, count(*) - count(usd) AS unconverted_count,
       round(sum(usd), 4)::DECIMAL(28, 4) AS amount_usd_total
FROM (
    SELECT *, date_trunc(grain, date_update)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM $usd_valued_transactions)
    WHERE date_update IS NOT NULL
)
GROUP BY grain, period_start, ROLLUP (currency_from)
