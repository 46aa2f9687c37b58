WITH fresh AS $daily_currency_metrics
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM prior_metrics
WHERE (date_update BETWEEN (SELECT min(date_update) FROM fresh)
                       AND (SELECT max(date_update) FROM fresh)) IS NOT TRUE
