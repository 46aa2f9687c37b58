WITH totals AS (
    SELECT (coalesce(sum(amount_usd_total), 0) * 10000)::BIGINT AS units,
           coalesce(sum(transaction_count), 0) AS "Transactions",
           count(DISTINCT date_update) AS "Active days",
           count(DISTINCT currency_from) AS "Currencies",
           min(date_update) || ' to ' || max(date_update) AS "Inclusive window",
           count(*) AS "Refreshed mart rows",
           (SELECT count(*) FROM $staged_records WHERE source = 'currencies' AND NOT is_current)
               AS "Superseded rates"
    FROM $staged_mart
),
in_cents AS (SELECT *, (abs(units) + 49 + abs(units) // 100 % 2) // 100 AS cents FROM totals)
SELECT *
FROM (
    SELECT format('${}{:,}.{:02d}', if(units < 0 AND cents > 0, '-', ''), cents // 100, cents % 100)
               AS "Total USD equivalent",
           COLUMNS(* EXCLUDE (units, cents))::VARCHAR
    FROM in_cents
) UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
