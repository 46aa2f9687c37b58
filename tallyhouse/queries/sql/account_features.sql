-- The features by which accounts are segmented.
SELECT account_number_from, ln(count(*)) AS log_count, avg(ln(usd)) AS mean_log_usd,
       1 - max(rows_in_currency) / count(*) AS foreign_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY account_number_from, currency_code) AS rows_in_currency
    FROM $usd_valued_transactions
    WHERE account_number_from IS NOT NULL AND amount > 0 AND usd_rate > 0
)
GROUP BY account_number_from
