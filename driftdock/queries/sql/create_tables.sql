SELECT table_name, column_name, column_type, ordinal, added_seq AS created_seq
FROM final_columns
QUALIFY added_seq = first(added_seq) OVER (PARTITION BY table_name ORDER BY ordinal)
