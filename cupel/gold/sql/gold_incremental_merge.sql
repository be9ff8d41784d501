SELECT customer_id, sum(amount) AS total_spent, count(transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM (
    SELECT transaction_id, customer_id, amount FROM silver_history
    UNION ALL
    SELECT transaction_id, customer_id, amount FROM {{decoded_messages}}
)
GROUP BY customer_id
