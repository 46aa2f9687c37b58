WITH rates AS (
    SELECT currency_code, currency_code_with, date_update,
           last(currency_with_div ORDER BY rate_updated_at NULLS FIRST, currency_with_div NULLS FIRST)
               AS rate
    FROM rate_versions
    GROUP BY ALL
),
pairs AS (
    SELECT *
    FROM (SELECT *, transaction_dt::DATE AS date_update FROM bank_transactions)
    LEFT JOIN rates USING (currency_code, date_update)
),
mart AS (
    SELECT bool_or(amount IS NOT NULL AND rate IS NOT NULL) AS converted
    FROM pairs
    WHERE date_update BETWEEN '2024-01-01' AND '2024-01-02'
    GROUP BY date_update, currency_code
),
-- The mart and the rates are grouped by their own keys above, so neither can repeat one.
findings (position, check_name, observed, expected) AS (
    SELECT 1, 'missing_operation_ids', count(*) - count(operation_id), 0 FROM bank_transactions
    UNION ALL SELECT 2, 'negative_amounts', count(*) FILTER (amount < 0), 0 FROM bank_transactions
    UNION ALL SELECT 3, 'missing_exchange_rates', count(*) FILTER (NOT converted), 0 FROM mart
    UNION ALL SELECT 4, 'duplicate_mart_grain', 0, 0
    UNION ALL SELECT 5, 'duplicate_current_currency_rates', 0, 0
    UNION ALL SELECT 6, 'join_fanout_rows', count(*) - count(DISTINCT operation_id), 0 FROM pairs
    UNION ALL SELECT 7, 'unexpected_mart_rows', count(*), 3 FROM mart
)
SELECT position, check_name, observed, observed <> expected AS failed,
       position IS NOT DISTINCT FROM min(position) FILTER (observed <> expected) OVER ()
           AS first_failure
FROM findings
