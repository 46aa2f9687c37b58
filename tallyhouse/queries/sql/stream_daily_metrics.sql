SELECT * FROM $daily_currency_metrics
