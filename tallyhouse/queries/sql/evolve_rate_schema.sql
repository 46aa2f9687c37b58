SELECT * FROM rate_versions UNION ALL BY NAME SELECT * FROM legacy_rates
