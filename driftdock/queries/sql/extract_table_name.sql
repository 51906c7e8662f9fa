SELECT seq, table_name, error FROM addressed
