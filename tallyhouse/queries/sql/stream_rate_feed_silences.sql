SELECT currency_code, currency_code_with,
       lag(rate_updated_at) OVER (
           PARTITION BY currency_code, currency_code_with ORDER BY rate_updated_at
       ) AS silent_from,
       rate_updated_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM rate_versions
WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND rate_updated_at IS NOT NULL
QUALIFY silent_until > silent_from + INTERVAL 24 HOUR
