-- Every non-empty line of both sources, split into unquoted fields; an empty field is null.
SELECT *, [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
] AS fields
FROM (
    SELECT 'transactions' AS source, * FROM transaction_csv
    UNION ALL
    SELECT 'currencies', * FROM rate_csv
)
WHERE line_text <> ''
