SELECT topic, msg_partition, msg_offset, octet_length(msg_value)::INT AS value_bytes,
       CASE WHEN value_bytes >= 1 THEN ('0x' || substr(hex(msg_value), 1, 2))::INT END AS magic_byte,
       CASE WHEN value_bytes >= 5 THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS schema_id,
       substr(hex(msg_value), 11) AS body_hex
FROM topic_messages
