SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS gap_start, msg_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_count,
       lag(msg_timestamp) OVER in_order AS before_at, msg_timestamp AS after_at
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp FROM topic_messages)
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
