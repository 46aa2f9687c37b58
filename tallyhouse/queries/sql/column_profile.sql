WITH cells AS (
    SELECT 'bank_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rate_versions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rate_versions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'bank_transactions' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE bank_transactions)
    UNION ALL
    SELECT 'rate_versions', column_name, column_type = 'VARCHAR' FROM (DESCRIBE rate_versions)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       if(is_text, coalesce(sum(n) FILTER (replace(value, ' ', '') = ''), 0), NULL)::BIGINT
           AS blank_count,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM declared
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
