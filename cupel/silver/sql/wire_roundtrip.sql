WITH records AS (
    SELECT *, "timestamp" AS timestamp_ms FROM {{decoded_messages}}
), compared AS (
    SELECT CASE WHEN regexp_matches(hex(msg_value), '^00.{8}') THEN ('0x' || hex(msg_value)[3:10])::BIGINT END
               AS schema_id,
           decoded, coalesce(substr(hex(msg_value), 11), '') AS body,
           CASE WHEN decoded THEN substr(value_hex, 11) ELSE '' END AS rewritten
    FROM {{framed_records}}
)
SELECT schema_id,
       CASE WHEN NOT decoded THEN 'undecodable' WHEN body = rewritten THEN 'identical'
            WHEN starts_with(body, rewritten) THEN 'shortened' ELSE 'respelled' END AS outcome,
       count(*) AS message_count, (sum(length(body) - length(rewritten)) // 2)::BIGINT AS lost_bytes
FROM compared GROUP BY ALL
