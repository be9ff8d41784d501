WITH messages AS (
    SELECT timezone('UTC', msg_timestamp)::DATE AS message_date, octet_length(msg_value) AS size,
           CASE WHEN size >= 5 AND starts_with(hex(msg_value), '00')
                THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS schema_id
    FROM (SELECT DISTINCT * FROM topic_messages)
)
SELECT message_date, schema_id, subject, schema_version, count(*) AS message_count,
       coalesce(sum(size), 0)::BIGINT AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY message_date) AS day_share
FROM messages LEFT JOIN schema_versions USING (schema_id)
GROUP BY message_date, schema_id, subject, schema_version
