WITH totals AS (
    SELECT date_trunc('month', timezone('UTC', event_timestamp))::DATE AS month_start, currency, customer_id,
           sum(amount) AS total_spent, count(transaction_id) AS transaction_count
    FROM silver_history
    WHERE customer_id IS NOT NULL AND currency IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
)
SELECT month_start, currency,
       (row_number() OVER (PARTITION BY month_start, currency ORDER BY round(total_spent, 2) DESC, customer_id))::INT
           AS spend_rank,
       customer_id, total_spent, transaction_count
FROM totals
QUALIFY spend_rank <= 10
