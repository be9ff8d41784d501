SELECT topic, msg_partition, msg_offset, timezone('UTC', msg_timestamp)::DATE AS message_date,
       count(*) AS copy_count, hex(msg_value) AS value_hex
FROM topic_messages
GROUP BY ALL
