SELECT
    seq,
    table_name,
    coalesce(reason, 'landed') AS outcome,
    CASE WHEN reason IS NULL THEN len(fields)::INT END AS filled_columns
FROM verdicts
