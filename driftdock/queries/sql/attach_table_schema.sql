SELECT
    seq,
    table_name,
    count(ordinal) > 0 AS table_exists,
    string_agg(column_name || ':' || column_type, ',' ORDER BY ordinal) AS table_schema,
    count(ordinal)::INT AS column_count
FROM addressed
LEFT JOIN catalog_columns USING (table_name)
WHERE table_name IS NOT NULL
GROUP BY seq, table_name
