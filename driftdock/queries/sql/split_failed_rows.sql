SELECT seq, table_name, reason IS NULL AS accepted, reason, location FROM verdicts
