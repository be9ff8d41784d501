SELECT later.submission_id, later.transaction_id, holder.submission_id AS blocked_by,
       (epoch_us(later.received_at) - epoch_us(holder.received_at)) // 1000 AS gap_ms,
       later.customer_id IS DISTINCT FROM holder.customer_id OR later.amount IS DISTINCT FROM holder.amount
           OR later.currency IS DISTINCT FROM holder.currency
           OR later.timestamp_ms IS DISTINCT FROM holder.timestamp_ms AS payload_differs
FROM producer_inbox AS later
JOIN {{ttl_dedup}} AS holder
  ON holder.transaction_id = later.transaction_id AND holder.submission_id <> later.submission_id
 AND epoch_us(later.received_at) - epoch_us(holder.received_at) BETWEEN 0 AND 3599999999
