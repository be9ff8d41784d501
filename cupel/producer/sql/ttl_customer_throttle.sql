WITH offered AS (
    SELECT *, customer_id AS chain, epoch_us(received_at) AS micros,
           row_number() OVER (ORDER BY received_at, submission_id) AS place,
           row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, submission_id DESC) AS rows_left
    FROM producer_inbox WHERE customer_id IS NOT NULL
)
SELECT submission_id, customer_id, received_at, row_number() OVER in_order AS accepted_no,
       rows_left - lead(rows_left, 1, 0) OVER in_order - 1 AS suppressed_count
FROM {{hourly_chain}}
WINDOW in_order AS (PARTITION BY customer_id ORDER BY place)
