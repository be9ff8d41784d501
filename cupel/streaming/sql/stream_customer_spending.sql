SELECT customer_id, currency, sum(amount) AS total_spent, count(*) AS transaction_count,
       avg(amount) AS avg_transaction_value, max(msg_timestamp) AS last_message_at
FROM {{decoded_messages}}
WHERE decoded
GROUP BY customer_id, currency
