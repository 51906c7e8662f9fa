SELECT seq, table_name, table_name IN (SELECT table_name FROM catalog_columns) AS table_exists
FROM addressed
WHERE table_name IS NOT NULL
