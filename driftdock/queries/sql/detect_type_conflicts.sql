SELECT
    seq,
    column_name,
    table_name,
    field_type,
    column_type,
    (count(*) FILTER (column_type IS NULL) OVER (PARTITION BY seq))::INT AS blocked_fields
FROM placed_fields
QUALIFY column_type <> field_type
