-- Each record's value under each of its file's header columns, with the narrowest type it fits.
WITH lines AS $csv_lines,
cells AS (
    SELECT source, file_name, r.line_no, r.line_text, unnest(h.fields) AS column_name,
           generate_subscripts(h.fields, 1)::INTEGER AS position, r.fields
    FROM (FROM lines WHERE line_no = 1) h
    LEFT JOIN (FROM lines WHERE line_no > 1) r USING (source, file_name)
)
SELECT * EXCLUDE (fields), fields[position] AS value,
       CASE WHEN value IS NULL THEN 'empty'
            WHEN regexp_full_match(value, ' *[-+]?\d+ *') THEN 'integer'
            WHEN regexp_full_match(value, ' *[-+]?\d+\.\d+ *') THEN 'decimal'
            WHEN value < '0001' OR TRY_CAST(value[:10] AS DATE) IS NULL THEN 'text'
            WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN 'date'
            WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN 'timestamp'
            ELSE 'text' END AS kind
FROM cells
