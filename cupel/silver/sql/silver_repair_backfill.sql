SELECT *, make_timestamp(timestamp_ms * 1000) AT TIME ZONE 'UTC' AS event_timestamp
FROM (
    SELECT transaction_id, customer_id, amount,
           translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
           timestamp_ms * CASE WHEN timestamp_ms BETWEEN 1000000000 AND 9999999999 THEN 1000 ELSE 1 END AS timestamp_ms
    FROM silver_history
)
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND isfinite(amount) AND currency <> ''
  AND timestamp_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND timestamp_ms < epoch_ms(TIMESTAMP '10000-01-01')
