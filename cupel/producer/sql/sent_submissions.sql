WITH offered AS (
    SELECT *, transaction_id AS chain, epoch_us(received_at) AS micros,
           row_number() OVER (ORDER BY received_at, submission_id) AS place
    FROM {{valid_submissions}}
)
SELECT * FROM {{hourly_chain}}
