SELECT currency_code, currency_code_with, date_update,
       first(currency_with_div ORDER BY rate_updated_at NULLS FIRST, source_row_number)
           AS first_rate,
       last(currency_with_div ORDER BY rate_updated_at NULLS FIRST, source_row_number)
           AS current_rate,
       min(currency_with_div) AS low_rate, max(currency_with_div) AS high_rate,
       count(*) AS version_count, count(DISTINCT currency_with_div) AS distinct_rates,
       count(*) FILTER (rate_updated_at::DATE > date_update) AS late_versions
FROM rate_versions
GROUP BY ALL
