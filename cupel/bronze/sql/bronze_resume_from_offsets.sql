SELECT topic, msg_partition, msg_offset, msg_timestamp, hex(msg_value) AS value_hex
FROM {{messages_with_resume_points}}
WHERE is_pending
