SELECT seq, column_name, table_name, field_type, CASE
    WHEN table_name NOT IN (SELECT table_name FROM catalog_columns) THEN 'new_table'
    WHEN column_type IS NULL THEN 'new_column'
    ELSE 'retyped'
END AS difference
FROM valid_fields
LEFT JOIN catalog_columns USING (table_name, column_name)
WHERE column_type IS DISTINCT FROM field_type
