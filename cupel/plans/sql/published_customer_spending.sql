SELECT customer_id::INT AS customer_id, sum(amount) AS total_spent, count(*) AS transaction_count,
       avg(amount) AS avg_transaction_value
FROM {{sent_submissions}}
GROUP BY 1
