WITH marked AS (
    SELECT *, transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY timestamp_ms NULLS LAST, customer_id NULLS LAST, amount NULLS LAST, currency NULLS LAST) = 1 AS kept
    FROM silver_history
)
SELECT currency, sum(amount) AS total_volume, count(transaction_id) AS total_count,
       sum(amount) FILTER (kept) AS unique_volume, count(transaction_id) FILTER (kept) AS unique_count,
       total_count - unique_count AS duplicate_count
FROM marked
GROUP BY currency
