WITH issued AS (
    SELECT currency_code, currency_code_with, date_update, rate_updated_at AS valid_from,
           last(currency_with_div ORDER BY source_row_number) AS currency_with_div
    FROM rate_versions
    WHERE COLUMNS(* EXCLUDE (currency_with_div)) IS NOT NULL
    GROUP BY ALL
),
changed AS (
    SELECT *
    FROM issued
    WINDOW w AS (PARTITION BY currency_code, currency_code_with, date_update ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
        OR currency_with_div IS DISTINCT FROM lag(currency_with_div) OVER w
)
SELECT * EXCLUDE (currency_with_div), lead(valid_from) OVER w AS valid_to, currency_with_div,
       lead(valid_from) OVER w IS NULL AS is_current
FROM changed
WINDOW w AS (PARTITION BY currency_code, currency_code_with, date_update ORDER BY valid_from)
