WITH messages AS (
    SELECT *, timezone('UTC', msg_timestamp) < date_trunc('day', timezone('UTC', max(msg_timestamp) OVER ())
                  - INTERVAL 17 HOUR) + INTERVAL 17 HOUR AS is_early
    FROM {{decoded_messages}}
), runs AS (
    SELECT unnest([1, 2]) AS run_no, count(*) AS silver_rows, count(DISTINCT [customer_id]) AS customer_rows,
           count(DISTINCT [currency]) AS currency_rows, count(transaction_id) AS gold_transactions
    FROM messages WHERE is_early
    UNION ALL
    SELECT 3, count(*), count(DISTINCT [customer_id]), count(DISTINCT [currency]), count(transaction_id) FROM messages
)
SELECT run_no, silver_rows - lag(silver_rows, 1, 0) OVER (ORDER BY run_no) AS bronze_added,
       bronze_added AS silver_added, silver_rows, customer_rows, currency_rows, gold_transactions
FROM runs
