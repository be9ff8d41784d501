SELECT line_id, transaction_id, customer_id, amount, currency, "timestamp", source_system, status
FROM {{converted_lines}}
WHERE reason IS NULL
