SELECT 'operation_id_present' AS rule_name, count(*) AS checked_rows,
       count(*) - count(operation_id) AS failure_count
FROM bank_transactions
UNION ALL
SELECT 'amount_present', count(*), count(*) - count(amount) FROM bank_transactions
UNION ALL
SELECT 'amount_at_least_zero', count(*), count(*) FILTER (amount < 0 OR amount IS NULL)
FROM bank_transactions
UNION ALL
SELECT 'rate_present', count(*), count(*) - count(currency_with_div) FROM rate_versions
