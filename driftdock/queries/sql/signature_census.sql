SELECT
    table_name,
    array_to_string([f.name || ':' || f.type FOR f IN fields], ',') AS signature,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS table_share,
    count(DISTINCT publisher_id) AS publisher_count,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, min(seq)) AS popularity
FROM inferred
JOIN broker_messages USING (seq)
WHERE error IS NULL
GROUP BY table_name, fields
