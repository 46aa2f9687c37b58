-- The four default checks that do not depend on the mart.
SELECT (SELECT count(*) - count(operation_id) FROM bank_transactions) AS missing_operation_ids,
       (SELECT count(*) FILTER (amount < 0) FROM bank_transactions) AS negative_amounts,
       (SELECT count(*) FILTER (quotes > 1)
        FROM (SELECT count(*) AS quotes FROM $current_rates GROUP BY currency_code, date_update)
       ) AS duplicate_current_currency_rates,
       (SELECT count(*) FROM $attach_daily_rate) - (SELECT count(*) FROM bank_transactions)
           AS join_fanout_rows
