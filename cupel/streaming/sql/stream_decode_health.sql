SELECT topic, msg_partition, time_bucket(INTERVAL 1 HOUR, msg_timestamp, 'UTC') AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (msg_value IS NULL) AS tombstone_count,
       count(msg_value) FILTER (NOT decoded) AS undecodable_count,
       count(*) FILTER (left(hex(msg_value), 2) NOT IN ('', '00')) AS bad_magic_count,
       (tombstone_count + undecodable_count) / message_count AS null_row_share
FROM {{decoded_messages}}
GROUP BY topic, msg_partition, hour_start
