WITH producer_inbox AS (
    SELECT line_id AS submission_id, received_at, transaction_id, customer_id, amount, currency,
           "timestamp" AS timestamp_ms, source_system
    FROM {{source_lines_conform}} JOIN source_lines USING (line_id)
)
SELECT currency, sum(amount) AS total_volume, count(transaction_id) AS total_count
FROM {{sent_submissions}} GROUP BY ALL
