WITH offered AS (
    SELECT *, transaction_id AS chain, epoch_us(msg_timestamp) AS micros,
           row_number() OVER (ORDER BY msg_timestamp, topic, msg_partition, msg_offset) AS place
    FROM {{decoded_messages}} WHERE decoded
)
SELECT topic, msg_partition, msg_offset, transaction_id, customer_id, amount, currency, "timestamp"
FROM {{hourly_chain}}
