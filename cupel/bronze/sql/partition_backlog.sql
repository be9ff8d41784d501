SELECT topic, msg_partition, count(*) AS message_count,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS message_share,
       max(msg_offset) AS last_offset, committed_until,
       count(*) FILTER (is_pending) AS pending_count,
       coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(msg_timestamp) FILTER (is_pending) AS oldest_pending_at
FROM {{messages_with_resume_points}}
GROUP BY topic, msg_partition, committed_until
