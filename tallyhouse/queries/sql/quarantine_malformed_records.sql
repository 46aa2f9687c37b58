SELECT source, file_name, line_no, line_text, bad_fields FROM $csv_records WHERE bad_fields <> ''
