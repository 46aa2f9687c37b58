WITH staged AS $staged_records,
mart AS $staged_mart,
t AS (
    SELECT count(*) AS n, count(DISTINCT operation_id) AS ids,
           count(*) - count(operation_id) AS without_id, count(*) FILTER (amount < 0) AS negative,
           min(transaction_dt)::DATE AS first_day, max(transaction_dt)::DATE AS last_day
    FROM staged
    WHERE source = 'transactions'
),
r AS (
    SELECT coalesce(sum(versions), 0) AS n, coalesce(sum(quotes), 0) AS in_force,
           count(*) FILTER (quotes > 1) AS contested
    FROM (
        SELECT count(*) AS versions, count(*) FILTER (is_current) AS quotes
        FROM staged
        WHERE source = 'currencies'
        GROUP BY currency_code, date_update
    )
),
m AS (
    SELECT count(*) AS n, count(*) - count(amount_usd_total) AS unconverted,
           count(*) - count(DISTINCT (date_update, currency_from)) AS repeated,
           coalesce(sum(fanout), 0) AS fanout
    FROM mart
),
figures AS (
    SELECT t.n AS transactions_rows, r.n AS currencies_rows, m.n AS mart_rows,
           m.n AS refreshed_rows, first_day AS refresh_start, last_day AS refresh_end,
           without_id AS "quality_check.missing_operation_ids",
           negative AS "quality_check.negative_amounts",
           unconverted AS "quality_check.missing_exchange_rates",
           repeated AS "quality_check.duplicate_mart_grain",
           contested AS "quality_check.duplicate_current_currency_rates",
           fanout AS "quality_check.join_fanout_rows",
           t.n AS "profile.transactions.row_count",
           ids AS "profile.transactions.distinct_operation_ids",
           first_day AS "profile.transactions.min_date",
           last_day AS "profile.transactions.max_date",
           r.n AS "profile.currencies.raw_row_count",
           in_force AS "profile.currencies.current_row_count",
           r.n - in_force AS "profile.currencies.superseded_versions",
           if(m.n > 0 AND without_id + negative + unconverted + repeated + contested + fanout = 0,
              'passed', 'failed') AS gate
    FROM t POSITIONAL JOIN r POSITIONAL JOIN m
)
SELECT *
FROM (SELECT COLUMNS(*)::VARCHAR FROM figures) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
