SELECT (row_number() OVER (ORDER BY round(total_spent, 2) DESC, customer_id))::INT AS spend_rank,
       customer_id, total_spent, transaction_count,
       transaction_count / (SELECT nullif(count(transaction_id), 0) FROM silver_history) AS transaction_share
FROM {{gold_customer_spending}}
WHERE customer_id IS NOT NULL AND isfinite(total_spent)
QUALIFY spend_rank <= 100
