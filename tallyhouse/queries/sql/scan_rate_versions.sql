SELECT file_name, row_number() OVER (ORDER BY file_name, line_no) AS source_row_number,
       currency_code, currency_code_with, date_update, currency_with_div, rate_updated_at
FROM $csv_records
WHERE source = 'currencies'
QUALIFY bad_fields = ''
