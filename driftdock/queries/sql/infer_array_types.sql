SELECT
    seq,
    field_name,
    field_type,
    json_array_length(value)::INT AS element_count,
    list_unique([
        regexp_replace(kind, 'U?BIGINT', 'DOUBLE') FOR kind IN json_type(value, '$[*]')
    ]) > 1 AS is_mixed
FROM record_fields
WHERE NOT contains(field_name, 'time') AND json_type(value) = 'ARRAY'
