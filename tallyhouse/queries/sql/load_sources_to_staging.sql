WITH judged AS (
    SELECT *, source = 'transactions'
                  AND count(operation_id) OVER (PARTITION BY source, operation_id) > 1 AS repeated
    FROM $csv_records
),
files AS (
    SELECT source, file_name, count(line_no) AS records,
           count(*) FILTER (bad_fields <> '') AS malformed_records,
           count(*) FILTER (repeated) AS repeated_id_records
    FROM (SELECT DISTINCT source, file_name FROM $csv_lines)
    LEFT JOIN judged USING (source, file_name)
    GROUP BY ALL
)
SELECT *, malformed_records = 0 AND repeated_id_records = 0 AS accepted,
       if(accepted, records, 0) AS staged_rows
FROM files
