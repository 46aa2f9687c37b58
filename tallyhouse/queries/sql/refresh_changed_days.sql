SELECT t.transaction_dt::DATE AS date_update, t.currency_code AS currency_from,
       sum(amount)::DECIMAL(18, 4) AS amount_total,
       round(sum(amount::DECIMAL(28, 4) * currency_with_div), 4)::DECIMAL(18, 4) AS amount_usd_total,
       count(*) AS transaction_count
FROM $merge_transaction_changes t
LEFT JOIN $current_rates r
    ON r.currency_code = t.currency_code AND r.date_update = t.transaction_dt::DATE
WHERE t.transaction_dt::DATE IN (
    SELECT transaction_dt::DATE FROM $stream_apply_changes
    UNION
    SELECT transaction_dt::DATE FROM bank_transactions SEMI JOIN transaction_changes USING (operation_id)
)
GROUP BY ALL
