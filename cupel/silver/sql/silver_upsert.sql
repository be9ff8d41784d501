WITH versions AS (
    SELECT transaction_id, customer_id, amount, currency, timestamp_ms AS "timestamp", 'history' AS origin
    FROM silver_history WHERE transaction_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM {{decoded_messages}} WHERE decoded
)
SELECT transaction_id, customer_id, amount, currency, "timestamp", origin
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY "timestamp" DESC NULLS LAST, origin = 'topic' DESC,
             msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC,
             customer_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST) = 1
