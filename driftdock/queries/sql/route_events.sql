SELECT seq, inferred.table_name, CASE
    WHEN error IS NOT NULL THEN 'invalid'
    WHEN seq IN (SELECT added_seq FROM final_columns WHERE ordinal = 1) THEN 'create'
    WHEN bool_or(column_type <> field_type) THEN 'conflict'
    WHEN bool_or(added_seq = seq) THEN 'evolve'
    ELSE 'direct'
END AS route
FROM inferred
LEFT JOIN placed_fields USING (seq)
GROUP BY seq, inferred.table_name, error
