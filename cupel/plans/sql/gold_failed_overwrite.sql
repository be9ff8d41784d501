WITH silver AS (
    SELECT unnest(['failed', 'retried']) AS moment, transaction_id, customer_id, amount, currency FROM silver_history
    UNION ALL
    SELECT 'retried', transaction_id, customer_id, amount, currency FROM {{decoded_messages}}
)
SELECT moment, 'customer_spending_summary' AS table_name, customer_id::VARCHAR AS group_key,
       sum(amount) AS total_amount, count(transaction_id) AS transaction_count
FROM silver GROUP BY moment, customer_id
UNION ALL
SELECT moment, 'currency_stats', currency, sum(amount), count(transaction_id) FROM silver GROUP BY moment, currency
