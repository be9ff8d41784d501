WITH dated AS (
    SELECT *, (event_timestamp AT TIME ZONE 'UTC')::DATE AS valid_from
    FROM silver_history
), versions AS (
    SELECT customer_id, valid_from, sum(amount) OVER so_far AS total_spent,
           count(transaction_id) OVER so_far AS transaction_count, avg(amount) OVER so_far AS avg_transaction_value
    FROM dated
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from) = 1
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_until,
       total_spent, transaction_count, avg_transaction_value
FROM versions
