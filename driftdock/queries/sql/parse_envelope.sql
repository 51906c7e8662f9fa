SELECT seq, table_name, error, location FROM envelopes
