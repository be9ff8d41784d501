SELECT later.customer_id, CASE WHEN earlier.transaction_count IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       earlier.transaction_count AS old_count, later.transaction_count AS new_count,
       earlier.total_spent AS old_total, later.total_spent AS new_total
FROM {{gold_incremental_merge}} AS later
LEFT JOIN {{gold_customer_spending}} AS earlier ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id
WHERE old_count IS DISTINCT FROM new_count
