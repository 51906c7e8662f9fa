-- The steps that the other statements in this folder start from.
WITH RECURSIVE

decoded AS (
    SELECT seq, decode(payload, 'replace') AS message FROM broker_messages
),

-- DuckDB also takes trailing commas, NaN and Infinity, so look for those outside of strings.
parsed AS (
    SELECT seq, CASE
        WHEN NOT regexp_matches(
            regexp_replace(message, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf'
        ) THEN TRY_CAST(message AS JSON)
    END AS document
    FROM decoded
),

repeating_a_key AS (
    SELECT DISTINCT seq, true AS repeats_a_key
    FROM parsed, json_tree(document)
    GROUP BY seq, parent, key
    HAVING count(*) > 1
),

addressed AS (
    SELECT
        seq,
        document,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR repeats_a_key
                THEN 'malformed_json'
            WHEN json_type(document, '$.table_name') IS DISTINCT FROM 'VARCHAR'
                OR NOT regexp_full_match(document ->> '$.table_name', '[A-Za-z_][A-Za-z0-9_]*')
                THEN 'bad_table_name'
        END AS error,
        CASE WHEN error IS NULL THEN lower(document ->> '$.table_name') END AS table_name
    FROM parsed
    LEFT JOIN repeating_a_key USING (seq)
),

with_data AS (
    SELECT * FROM addressed WHERE error IS NULL AND json_type(document, '$.data') = 'OBJECT'
),

sent_fields AS (
    SELECT seq, table_name, key AS field_name, value
    FROM with_data, json_each(document, '$.data')
    WHERE key <> 'table_name'
    UNION ALL
    SELECT seq, table_name, 'table_name', to_json(table_name) FROM with_data
),

unusable_keys AS (
    SELECT seq, field_name
    FROM sent_fields
    QUALIFY count(*) OVER (PARTITION BY seq, lower(field_name)) > 1
        OR NOT regexp_full_match(field_name, '[A-Za-z_][A-Za-z0-9_]*')
        OR lower(field_name) IN ('_seq', '_batch', '_metadata')
),

envelopes AS (
    SELECT seq, table_name, location, CASE
        WHEN addressed.error IS NOT NULL THEN addressed.error
        WHEN seq NOT IN (SELECT seq FROM with_data) THEN 'bad_data'
        WHEN location IS NOT NULL THEN 'bad_column_name'
    END AS error
    FROM addressed
    LEFT JOIN (SELECT seq, min(field_name) AS location FROM unusable_keys GROUP BY seq) USING (seq)
),

scalar_types (json_type, column_type) AS (
    VALUES
        ('VARCHAR', 'string'),
        ('BIGINT', 'double'),
        ('UBIGINT', 'double'),
        ('DOUBLE', 'double'),
        ('BOOLEAN', 'boolean')
),

-- The fields of well-formed messages. field_type is null if the field can have none.
record_fields AS (
    SELECT sent_fields.*, lower(field_name) AS column_name, CASE
        WHEN NOT contains(field_name, 'time')
            THEN coalesce(own.column_type, 'array<' || head.column_type || '>')
        WHEN regexp_full_match(
                value ->> '$',
                '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d\.\d{3}|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}'
            )
            AND year(
                try_strptime(value ->> '$', ['%d-%m-%Y %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S.%f'])
            ) > 0
            THEN 'timestamp'
    END AS field_type
    FROM sent_fields
    LEFT JOIN scalar_types own ON own.json_type = json_type(value)
    LEFT JOIN scalar_types head ON head.json_type = json_type(value, '$[0]')
    WHERE seq IN (SELECT seq FROM envelopes WHERE error IS NULL)
),

inferred AS (
    SELECT
        seq,
        table_name,
        coalesce(envelopes.error, fault.error) AS error,
        coalesce(envelopes.location, fault.location) AS location,
        CASE WHEN fault IS NULL THEN fields END AS fields
    FROM envelopes
    LEFT JOIN (
        SELECT
            seq,
            list({name: column_name, type: field_type} ORDER BY column_name) AS fields,
            min({
                error: if(contains(field_name, 'time'), 'bad_timestamp', 'untypable_value'),
                location: column_name
            }) FILTER (field_type IS NULL) AS fault
        FROM record_fields
        GROUP BY seq
    ) USING (seq)
),

valid_fields AS (
    SELECT * FROM record_fields WHERE seq IN (SELECT seq FROM inferred WHERE error IS NULL)
),

-- Each table's event schemas, numbered in the order in which they first came.
shapes AS (
    SELECT
        table_name,
        fields,
        min(seq) AS first_seq,
        row_number() OVER (PARTITION BY table_name ORDER BY min(seq)) AS step
    FROM inferred
    WHERE error IS NULL
    GROUP BY table_name, fields
),

growth (table_name, step, columns) AS (
    SELECT table_name, 0::BIGINT, coalesce(
        list({name: column_name, type: column_type} ORDER BY ordinal) FILTER (ordinal IS NOT NULL),
        []
    )
    FROM catalog_columns FULL JOIN (SELECT DISTINCT table_name FROM shapes) USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT table_name, step, if(
        list_has_any([f.name FOR f IN lacking], [c.name FOR c IN columns]),
        columns,
        columns || lacking
    )
    FROM (
        SELECT shapes.*, columns, [f FOR f IN fields IF NOT list_contains(columns, f)] AS lacking
        FROM growth
        JOIN shapes ON shapes.table_name = growth.table_name AND shapes.step = growth.step + 1
    )
),

final_columns AS (
    SELECT
        table_name,
        listed.name AS column_name,
        listed.type AS column_type,
        ordinal::INT AS ordinal,
        arg_min_null(first_seq, step) AS added_seq
    FROM (
        SELECT *, unnest(columns) AS listed, generate_subscripts(columns, 1) AS ordinal FROM growth
    )
    LEFT JOIN shapes USING (table_name, step)
    GROUP BY ALL
),

-- Each valid field with the column that it has just after its own event.
placed_fields AS (
    SELECT valid_fields.*, column_type, added_seq
    FROM valid_fields
    LEFT JOIN final_columns listed
        ON listed.table_name = valid_fields.table_name
        AND listed.column_name = valid_fields.column_name
        AND coalesce(added_seq <= seq, true)
),

-- What has to fit: each element of an array in an array column, and every other value as a whole.
offered_values AS (
    SELECT seq, column_name, value, field_type AS own_type, column_type AS wanted_type
    FROM placed_fields
    WHERE NOT (field_type LIKE 'array%' AND column_type LIKE 'array%')
    UNION ALL
    SELECT seq, column_name, element, scalar_types.column_type, elements.column_type[7:-2]
    FROM (
        SELECT *, unnest(value::JSON[]) AS element
        FROM placed_fields
        WHERE field_type LIKE 'array%' AND column_type LIKE 'array%'
    ) elements
    LEFT JOIN scalar_types ON scalar_types.json_type = json_type(element)
),

refusals AS (
    SELECT seq, 1 AS rank, 'unknown_column' AS reason, column_name
    FROM placed_fields
    WHERE column_type IS NULL
    UNION ALL
    SELECT seq, 2, 'type_mismatch', column_name
    FROM offered_values
    WHERE NOT CASE
        WHEN own_type = wanted_type THEN true
        WHEN wanted_type = 'string' AND own_type IN ('double', 'boolean') THEN true
        WHEN wanted_type = 'double' AND own_type = 'string'
            THEN regexp_full_match(value ->> '$', '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        WHEN wanted_type = 'boolean' AND own_type = 'string'
            THEN lower(value ->> '$') IN ('true', 'false')
        WHEN wanted_type = 'bigint' AND own_type = 'double'
            THEN TRY_CAST(value AS BIGINT) IS NOT DISTINCT FROM value::DOUBLE
        ELSE false
    END
),

verdicts AS (
    SELECT
        seq,
        table_name,
        fields,
        coalesce(error, refusal.reason) AS reason,
        coalesce(location, refusal.column_name) AS location
    FROM inferred
    LEFT JOIN (
        SELECT DISTINCT ON (seq) * FROM refusals ORDER BY seq, rank, column_name
    ) refusal USING (seq)
)

