SELECT table_name, column_name, column_type, ordinal, added_seq
FROM final_columns
WHERE added_seq IS NOT NULL AND table_name IN (SELECT table_name FROM catalog_columns)
