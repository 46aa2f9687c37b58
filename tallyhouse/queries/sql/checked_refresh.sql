WITH mart AS (
    SELECT * FROM $daily_currency_metrics WHERE date_update = '2024-02-15'
    UNION ALL BY NAME
    SELECT * FROM prior_metrics WHERE date_update IS DISTINCT FROM '2024-02-15'
),
outcome AS (
    SELECT DATE '2024-02-15' AS refresh_start, DATE '2024-02-15' AS refresh_end,
           (SELECT count(*) FROM mart WHERE date_update = '2024-02-15') AS refreshed_rows,
           (SELECT count(*) FROM mart) AS mart_rows,
           missing_operation_ids, negative_amounts,
           (SELECT count(*) - count(amount_usd_total) FROM mart) AS missing_exchange_rates,
           (SELECT count(*) FILTER (n > 1)
            FROM (SELECT count(*) AS n FROM mart GROUP BY date_update, currency_from)
           ) AS duplicate_mart_grain,
           duplicate_current_currency_rates, join_fanout_rows
    FROM $staging_faults
)
SELECT *, missing_operation_ids + negative_amounts + missing_exchange_rates + duplicate_mart_grain
              + duplicate_current_currency_rates + join_fanout_rows = 0 AS passed
FROM outcome
