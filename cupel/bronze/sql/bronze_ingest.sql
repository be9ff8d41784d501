SELECT hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, topic, msg_partition, msg_offset,
       msg_timestamp, timestamp_type
FROM topic_messages
