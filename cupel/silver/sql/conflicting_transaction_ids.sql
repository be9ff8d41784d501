SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, amount, currency, timestamp_ms)) AS variant_count,
       concat_ws(',', CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
                      CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
                      CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
                      CASE WHEN count(DISTINCT [timestamp_ms]) > 1 THEN 'timestamp_ms' END) AS differing_fields
FROM silver_history
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING variant_count > 1
