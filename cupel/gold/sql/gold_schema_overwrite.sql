SELECT customer_id, sum(amount) AS total_spent, count(transaction_id) AS transaction_count,
       count(DISTINCT currency) AS currency_count,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM silver_history
GROUP BY customer_id
