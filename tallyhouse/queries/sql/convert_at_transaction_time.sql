WITH issued AS (
    SELECT *
    FROM rate_versions
    WHERE currency_code_with = 840 AND rate_updated_at IS NOT NULL
    QUALIFY source_row_number = max(source_row_number) OVER (
        PARTITION BY currency_code, date_update, rate_updated_at
    )
)
SELECT t.operation_id, t.currency_code, t.transaction_dt, t.amount,
       r.source_row_number, r.currency_with_div,
       (t.amount::DECIMAL(28, 4) * r.currency_with_div)::DECIMAL(37, 12) AS amount_usd
FROM bank_transactions t
ASOF LEFT JOIN issued r
    ON r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
    AND t.transaction_dt >= r.rate_updated_at
