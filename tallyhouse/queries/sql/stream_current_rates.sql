SELECT *, count(*) OVER rate AS version_count
FROM rate_versions
WINDOW rate AS (PARTITION BY currency_code, currency_code_with, date_update)
QUALIFY row_number() OVER (rate ORDER BY rate_updated_at DESC NULLS LAST, source_row_number DESC) = 1
