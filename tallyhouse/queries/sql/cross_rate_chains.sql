-- Lists every chain that visits no currency twice, then picks each currency's best.
WITH RECURSIVE links AS (
    SELECT date_update, currency_code, currency_code_with AS quote, currency_with_div::DOUBLE AS rate
    FROM $current_rates
    WHERE date_update IS NOT NULL AND currency_code <> currency_code_with AND currency_code <> 840
      AND currency_with_div > 0
),
chains AS (
    SELECT date_update, currency_code, [quote] AS steps, rate FROM links WHERE quote = 840
    UNION ALL
    SELECT l.date_update, l.currency_code, list_prepend(l.quote, c.steps), l.rate * c.rate
    FROM links l
    JOIN chains c ON c.date_update = l.date_update AND c.currency_code = l.quote
    WHERE NOT list_contains(c.steps, l.currency_code)
)
SELECT date_update, currency_code, len(steps)::INTEGER AS hops, steps[1] AS next_currency,
       rate AS usd_rate
FROM (SELECT DISTINCT date_update, currency_code FROM links)
LEFT JOIN chains USING (date_update, currency_code)
QUALIFY row_number() OVER (PARTITION BY date_update, currency_code ORDER BY len(steps), steps) = 1
