WITH totals AS (SELECT * FROM $daily_totals WHERE currency_from IS NOT NULL),
grid AS (
    SELECT currency_from,
           unnest(generate_series(DATE '2024-01-08', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT currency_from FROM totals)
),
counts AS (
    SELECT day AS date_update, g.currency_from, coalesce(t.transaction_count, 0) AS transaction_count,
           coalesce(b.transaction_count, 0) AS week_before_count
    FROM grid g
    LEFT JOIN totals t ON t.currency_from = g.currency_from AND t.date_update = day
    LEFT JOIN totals b ON b.currency_from = g.currency_from AND b.date_update = day - 7
)
SELECT *, CASE WHEN transaction_count < week_before_count / 2 THEN 'drop'
               WHEN transaction_count > week_before_count * 2 THEN 'spike'
               ELSE 'ok' END AS signal
FROM counts
