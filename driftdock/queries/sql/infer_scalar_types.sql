SELECT
    table_name,
    column_name,
    coalesce(field_type, 'untypable') AS field_type,
    count(*) AS field_count,
    min(seq) AS first_seq
FROM record_fields
WHERE NOT contains(field_name, 'time') AND json_type(value) IS DISTINCT FROM 'ARRAY'
GROUP BY ALL
