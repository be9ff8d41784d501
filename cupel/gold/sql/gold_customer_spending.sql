SELECT customer_id, sum(amount) AS total_spent, count(transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM silver_history
GROUP BY customer_id
