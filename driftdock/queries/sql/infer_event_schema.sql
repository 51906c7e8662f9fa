SELECT
    seq,
    table_name,
    array_to_string([f.name || ':' || f.type FOR f IN fields], ',') AS signature,
    error,
    location
FROM inferred
