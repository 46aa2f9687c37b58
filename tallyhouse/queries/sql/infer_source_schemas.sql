SELECT source, file_name, position, coalesce(column_name, '') AS column_name,
       count(line_no) AS records, count(line_no) - count(value) AS null_count,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(kind IN ('empty', 'integer')) THEN 'integer'
            WHEN bool_and(kind IN ('empty', 'integer', 'decimal')) THEN 'decimal'
            WHEN bool_and(kind IN ('empty', 'date')) THEN 'date'
            WHEN bool_and(kind IN ('empty', 'timestamp')) THEN 'timestamp'
            ELSE 'text' END AS inferred_type
FROM $csv_cells
GROUP BY ALL
