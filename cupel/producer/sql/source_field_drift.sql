SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS line_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
       member.key IN ('transaction_id', 'customer_id', 'amount', 'currency', 'timestamp') AS in_record
FROM {{source_objects}} AS line, LATERAL json_each(line.object) AS member
GROUP BY ALL
