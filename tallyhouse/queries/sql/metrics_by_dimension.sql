SELECT coalesce(nullif(concat_ws(',',
           if(grouping(country) = 0, 'country', NULL),
           if(grouping(status) = 0, 'status', NULL),
           if(grouping(transaction_type) = 0, 'transaction_type', NULL)), ''), 'all') AS grouped_by,
       country, status, transaction_type, count(*) AS transaction_count,
       round(sum(usd), 4)::DECIMAL(28, 4) AS amount_usd_total
FROM $usd_valued_transactions
GROUP BY CUBE (country, status, transaction_type)
HAVING count(*) > 0
