-- The version in force per base, quote and day.
SELECT *
FROM rate_versions
QUALIFY row_number() OVER (
    PARTITION BY currency_code, currency_code_with, date_update
    ORDER BY rate_updated_at DESC NULLS LAST, source_row_number DESC
) = 1
