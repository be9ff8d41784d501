WITH records AS (
    SELECT * FROM silver_history
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
      AND currency IS NOT NULL AND timestamp_ms IS NOT NULL
)
SELECT 'transactions' AS topic, transaction_id, value_hex FROM {{framed_records}}
