SELECT submission_id, 'transaction_id' AS field_name, 'missing' AS problem, source_system
FROM producer_inbox WHERE transaction_id IS NULL
UNION ALL SELECT submission_id, 'customer_id', 'missing', source_system FROM producer_inbox WHERE customer_id IS NULL
UNION ALL SELECT submission_id, 'amount', 'missing', source_system FROM producer_inbox WHERE amount IS NULL
UNION ALL SELECT submission_id, 'currency', 'missing', source_system FROM producer_inbox WHERE currency IS NULL
UNION ALL SELECT submission_id, 'timestamp_ms', 'missing', source_system FROM producer_inbox WHERE timestamp_ms IS NULL
UNION ALL SELECT submission_id, 'customer_id', 'out_of_range', source_system
FROM producer_inbox WHERE customer_id NOT BETWEEN -2147483648 AND 2147483647
