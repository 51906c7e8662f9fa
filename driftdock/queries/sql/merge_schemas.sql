SELECT table_name, column_name, column_type, ordinal, added_seq FROM final_columns
