WITH acknowledgements AS (
    SELECT transaction_id, topic, msg_partition, msg_offset, min(reported_at) AS first_reported_at
    FROM delivery_reports WHERE error_text IS NULL GROUP BY ALL
), held AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, decoded, transaction_id AS held_id FROM {{decoded_messages}}
)
SELECT transaction_id, topic, msg_partition, msg_offset,
       CASE WHEN decoded IS NULL THEN 'missing' WHEN NOT decoded THEN 'unreadable' ELSE 'other_id' END AS finding,
       first_reported_at
FROM acknowledgements LEFT JOIN held USING (topic, msg_partition, msg_offset)
WHERE held_id IS DISTINCT FROM transaction_id
