WITH messages AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, hex(msg_value) AS value_hex, decoded
    FROM {{decoded_messages}}
)
SELECT topic, msg_partition, msg_offset,
       CASE WHEN value_hex IS NULL THEN 'tombstone'
            WHEN length(value_hex) <= 10 THEN 'short_frame'
            WHEN NOT starts_with(value_hex, '00') THEN 'bad_magic'
            WHEN subject IS NULL THEN 'unknown_schema'
            WHEN subject <> topic || '-value' THEN 'foreign_subject'
            WHEN NOT decoded THEN 'bad_body' END AS reason,
       value_hex
FROM messages LEFT JOIN schema_versions ON schema_id = TRY_CAST('0x' || substr(value_hex, 3, 8) AS BIGINT)
WHERE reason IS NOT NULL
