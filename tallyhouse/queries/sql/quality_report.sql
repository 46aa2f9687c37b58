WITH faults AS (
    SELECT *,
           (SELECT count(*) - count(amount_usd_total) FROM prior_metrics) AS missing_exchange_rates,
           (SELECT count(*) FROM $duplicate_mart_grain) AS duplicate_mart_grain
    FROM $staging_faults
)
SELECT check_name, failure_count,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(check_name, '_')], ' ')
           AS label,
       failure_count || ' failures' AS failures_text
FROM (UNPIVOT faults ON COLUMNS(*) INTO NAME check_name VALUE failure_count)
