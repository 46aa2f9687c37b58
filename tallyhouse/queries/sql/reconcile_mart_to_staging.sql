WITH stored AS (
    SELECT date_update, currency_from, sum(transaction_count) AS n, sum(amount_total) AS total
    FROM prior_metrics
    WHERE date_update IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(t.date_update, m.date_update) AS date_update,
       coalesce(t.currency_from, m.currency_from) AS currency_from,
       coalesce(t.transaction_count, 0) AS staged_count, coalesce(m.n, 0)::BIGINT AS mart_count,
       (coalesce(m.total, 0) - coalesce(t.amount_total, 0))::DECIMAL(29, 4) AS amount_gap,
       CASE WHEN m.date_update IS NULL THEN 'not_in_mart'
            WHEN t.date_update IS NULL THEN 'not_in_staging'
            WHEN staged_count <> mart_count OR amount_gap <> 0 THEN 'differs'
            ELSE 'agrees' END AS finding
FROM $daily_totals t
FULL JOIN stored m
    ON m.date_update = t.date_update AND m.currency_from IS NOT DISTINCT FROM t.currency_from
