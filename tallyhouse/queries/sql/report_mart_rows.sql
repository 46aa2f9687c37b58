-- Rounding half to even is spelt out on integers, so that no tie is lost to floating point.
WITH mart AS (
    SELECT *, row_number() OVER (ORDER BY date_update, currency_from NULLS FIRST) AS position,
           max(amount_usd_total) OVER () AS largest
    FROM $daily_currency_metrics
),
fractions AS (
    SELECT position, unnest(['native', 'usd', 'percent']) AS figure,
           (unnest([amount_total::DECIMAL(38, 4), amount_usd_total,
                    amount_usd_total::DECIMAL(38, 4) * 1000]) * 10000)::HUGEINT AS above,
           (unnest([0.01, 0.01, nullif(largest, 0)::DECIMAL(38, 4)]) * 10000)::HUGEINT AS below
    FROM mart
),
figures AS (
    SELECT position, figure, abs(above) // abs(below) AS down,
           down + (2 * (abs(above) % abs(below)) + down % 2 > abs(below))::INTEGER AS size,
           size * sign(above) * sign(below) AS nearest,
           if(nearest < 0, '-', '') || format('{:,}.{:02d}', (size // 100)::BIGINT,
                                              (size % 100)::INTEGER) AS money
    FROM fractions
)
SELECT position, date_update,
       CASE currency_from WHEN 840 THEN 'USD' WHEN 978 THEN 'EUR' ELSE currency_from::VARCHAR END
           AS currency_label,
       max(money) FILTER (figure = 'native') AS native_text,
       '$' || max(money) FILTER (figure = 'usd') AS usd_text,
       transaction_count,
       (max(nearest) FILTER (figure = 'percent')::DECIMAL(30, 0) * 0.1)::DECIMAL(24, 1)
           AS percent_of_max
FROM mart JOIN figures USING (position)
GROUP BY ALL
