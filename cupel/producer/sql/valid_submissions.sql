SELECT * FROM producer_inbox
WHERE transaction_id IS NOT NULL AND customer_id BETWEEN -2147483648 AND 2147483647
  AND amount IS NOT NULL AND currency IS NOT NULL AND timestamp_ms IS NOT NULL
