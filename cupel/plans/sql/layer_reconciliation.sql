WITH messages AS {{decoded_messages}}
SELECT unnest(['topic', 'bronze']) AS layer, count(*) AS row_count, count(*) - count(msg_value) AS null_count,
       NULL::BIGINT AS transaction_count
FROM messages
UNION ALL
SELECT 'silver', count(*), count(*) - count(transaction_id), count(transaction_id) FROM messages
UNION ALL
SELECT 'gold_customer', count(DISTINCT [customer_id]), count(DISTINCT [customer_id]) - count(DISTINCT customer_id),
       count(transaction_id)
FROM messages
UNION ALL
SELECT 'gold_currency', count(DISTINCT [currency]), count(DISTINCT [currency]) - count(DISTINCT currency),
       count(transaction_id)
FROM messages
