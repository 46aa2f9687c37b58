SELECT currency_code, currency_code_with, date_update, count(*) AS rows_at_grain,
       count(DISTINCT (currency_with_div, rate_updated_at)) AS distinct_rows
FROM rate_versions
GROUP BY ALL
HAVING rows_at_grain > 1
