-- The records of the accepted files; is_current marks the rate versions in force.
SELECT r.*, source = 'currencies' AND row_number() OVER (
           PARTITION BY source, currency_code, currency_code_with, date_update
           ORDER BY rate_updated_at DESC NULLS LAST, file_name DESC, line_no DESC
       ) = 1 AS is_current
FROM $csv_records r
JOIN $load_sources_to_staging USING (source, file_name)
WHERE accepted
