SELECT * FROM $current_rates
