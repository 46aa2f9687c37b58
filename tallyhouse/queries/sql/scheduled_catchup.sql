SELECT * EXCLUDE (fanout) FROM $staged_mart WHERE date_update BETWEEN '2024-01-01' AND '2024-01-14'
