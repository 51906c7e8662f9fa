SELECT
    seq,
    table_name,
    count(*) FILTER (field_type = column_type) = greatest(count(*), width) AS is_equal,
    count(*) FILTER (field_type = column_type) = count(*) AS is_subset,
    (width - count(column_type))::INT AS absent_columns
FROM valid_fields
JOIN (SELECT table_name, count(*) AS width FROM catalog_columns GROUP BY ALL) USING (table_name)
LEFT JOIN catalog_columns USING (table_name, column_name)
GROUP BY seq, table_name, width
