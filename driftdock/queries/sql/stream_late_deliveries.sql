SELECT
    seq,
    publisher_id,
    max(epoch_us(publish_time)) OVER (ORDER BY seq) - epoch_us(publish_time) AS behind_micros,
    seq > min(seq) OVER (PARTITION BY message_id) AS is_redelivery
FROM broker_messages
QUALIFY behind_micros > 10 * 60 * 1000000
