SELECT date_trunc('hour', transaction_dt) AS hour_start, count(*) AS transaction_count,
       count(*) - count(operation_id) AS missing_operation_ids,
       count(*) - count(amount) AS missing_amounts, count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) - count(usd_rate) AS missing_rates
FROM $usd_valued_transactions
GROUP BY ALL
