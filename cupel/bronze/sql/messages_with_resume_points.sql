-- Each distinct message with its partition's greatest committed offset.
SELECT *, coalesce(msg_offset >= committed_until, true) AS is_pending
FROM (SELECT DISTINCT * FROM topic_messages)
LEFT JOIN (
    SELECT topic, msg_partition, max(until_offset) AS committed_until
    FROM checkpoint_ranges WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (topic, msg_partition)
