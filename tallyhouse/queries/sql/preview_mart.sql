WITH records AS (FROM $csv_records WHERE bad_fields = ''),
rates AS (
    FROM records
    WHERE source = 'currencies'
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, currency_code_with, date_update
        ORDER BY rate_updated_at DESC NULLS LAST, file_name DESC, line_no DESC
    ) = 1
)
SELECT t.transaction_dt::DATE AS date_update, t.currency_code AS currency_from,
       sum(t.amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(t.amount::DECIMAL(28, 4) * r.currency_with_div), 4)::DECIMAL(18, 4)
           AS amount_usd_total,
       count(*) AS transaction_count
FROM records t
LEFT JOIN rates r ON r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
WHERE t.source = 'transactions' AND t.transaction_dt IS NOT NULL
GROUP BY 1, 2
QUALIFY bool_and(count(*) = count(DISTINCT (t.file_name, t.line_no))) OVER ()
