WITH monthly AS (
    SELECT date_trunc('month', date_update)::DATE AS month_start, account_number_from,
           round(sum(usd), 4)::DECIMAL(28, 4) AS amount_usd_total, count(*) AS transaction_count
    FROM $usd_valued_transactions
    WHERE usd IS NOT NULL AND account_number_from IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY amount_usd_total DESC, account_number_from
       )::INTEGER AS position,
       account_number_from, amount_usd_total, transaction_count,
       amount_usd_total::DOUBLE / nullif(sum(amount_usd_total) OVER (PARTITION BY month_start), 0)
           AS usd_share
FROM monthly
QUALIFY position <= 20
