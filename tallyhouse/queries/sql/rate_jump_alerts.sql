SELECT currency_code, currency_code_with, date_update, currency_with_div,
       lag(date_update) OVER w AS previous_date, lag(currency_with_div) OVER w AS previous_rate,
       currency_with_div::DOUBLE / previous_rate::DOUBLE - 1 AS change_ratio
FROM $current_rates
WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND date_update IS NOT NULL
  AND currency_with_div > 0
WINDOW w AS (PARTITION BY currency_code, currency_code_with ORDER BY date_update)
QUALIFY abs(currency_with_div - previous_rate)::DECIMAL(38, 8) * 50 > previous_rate
