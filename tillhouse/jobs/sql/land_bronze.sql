WITH fields (dataset, file_format, column_name, column_type) AS (
    SELECT 'payments', 'csv', column_name, column_type FROM (DESCRIBE payments)
    UNION ALL SELECT 'shipments', 'csv', column_name, column_type FROM (DESCRIBE shipments)
    UNION ALL SELECT 'web_events', 'avro', column_name, column_type FROM (DESCRIBE web_events)
),
cells (dataset, column_name, value) AS (
    SELECT 'payments', name, nullif(value, '')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments', name, nullif(value, '')
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'web_events', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM web_events) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT dataset, column_name, file_format, count(cells.dataset) AS row_count, row_count - count(value) AS null_count,
       if(column_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS text_chars
FROM fields LEFT JOIN cells USING (dataset, column_name)
WHERE column_name <> 'landed_on'
GROUP BY dataset, column_name, file_format, column_type
