WITH offered AS (
    SELECT *, transaction_id AS chain, epoch_us(received_at) AS micros,
           row_number() OVER (ORDER BY received_at, submission_id) AS place
    FROM producer_inbox WHERE transaction_id IS NOT NULL
)
SELECT * EXCLUDE (chain, micros, place) FROM {{hourly_chain}}
