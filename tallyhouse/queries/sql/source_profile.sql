WITH figures AS (
    SELECT count(*) AS "transactions.row_count",
           count(DISTINCT operation_id) AS "transactions.distinct_operation_ids",
           min(transaction_dt)::DATE AS "transactions.min_date",
           max(transaction_dt)::DATE AS "transactions.max_date",
           (SELECT count(*) FROM rate_versions) AS "currencies.raw_row_count",
           (SELECT count(*) FROM $current_rates) AS "currencies.current_row_count"
    FROM bank_transactions
)
SELECT *
FROM (
    SELECT COLUMNS(*)::VARCHAR,
           ("currencies.raw_row_count" - "currencies.current_row_count")::VARCHAR
               AS "currencies.superseded_versions"
    FROM figures
) UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
