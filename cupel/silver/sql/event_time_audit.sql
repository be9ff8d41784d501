WITH times AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_timestamp, "timestamp" AS recorded,
           floor(epoch_us(msg_timestamp) * 0.001)::BIGINT AS sent
    FROM {{decoded_messages}} WHERE decoded
)
SELECT timezone('UTC', msg_timestamp)::DATE AS message_date,
       CASE WHEN recorded BETWEEN 1000000000 AND 9999999999 THEN 'seconds'
            WHEN recorded < 946684800000 THEN 'implausible'
            WHEN recorded > sent THEN 'future'
            WHEN recorded >= sent - 300000 THEN 'on_time'
            WHEN recorded >= sent - 3600000 THEN 'within_hour'
            WHEN recorded >= sent - 86400000 THEN 'within_day'
            ELSE 'older' END AS time_class,
       count(*) AS message_count, min(recorded) AS min_timestamp, max(recorded) AS max_timestamp
FROM times
GROUP BY ALL
