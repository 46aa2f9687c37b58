-- The mart of the accepted files, and the rows that several quotes added to each of its rows.
WITH staged AS $staged_records
SELECT t.transaction_dt::DATE AS date_update, t.currency_code AS currency_from,
       sum(t.amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(t.amount::DECIMAL(28, 4) * r.currency_with_div), 4)::DECIMAL(18, 4)
           AS amount_usd_total,
       count(*) AS transaction_count, count(*) - count(DISTINCT (t.file_name, t.line_no)) AS fanout
FROM staged t
LEFT JOIN staged r
    ON r.is_current AND r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
WHERE t.source = 'transactions' AND t.transaction_dt IS NOT NULL
GROUP BY ALL
