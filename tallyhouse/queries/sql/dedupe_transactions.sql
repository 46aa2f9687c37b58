SELECT *, count(*) OVER (PARTITION BY operation_id) - 1 AS dropped_rows
FROM bank_transactions
WHERE operation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY operation_id
    ORDER BY transaction_dt DESC NULLS LAST, account_number_from DESC NULLS LAST,
             currency_code DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST,
             transaction_type DESC NULLS LAST, amount DESC NULLS LAST
) = 1
