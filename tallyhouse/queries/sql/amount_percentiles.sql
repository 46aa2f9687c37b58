WITH months AS (
    SELECT date_trunc('month', transaction_dt)::DATE AS month_start, currency_code AS currency_from,
           count(*) AS amount_count, list(amount ORDER BY amount) AS amounts
    FROM bank_transactions
    WHERE transaction_dt IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts), amounts[1] AS min_amount,
       amounts[ceil(0.5 * amount_count)::BIGINT] AS p50,
       amounts[ceil(0.9 * amount_count)::BIGINT] AS p90,
       amounts[ceil(0.99 * amount_count)::BIGINT] AS p99, amounts[-1] AS max_amount
FROM months
