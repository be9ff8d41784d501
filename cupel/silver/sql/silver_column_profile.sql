SELECT 'transaction_id' AS column_name, count(*) AS row_count, count(*) - count(transaction_id) AS null_count,
       count(DISTINCT transaction_id) AS distinct_count,
       count(*) FILTER (NOT regexp_full_match(transaction_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
           AS suspect_count
FROM silver_history
UNION ALL
SELECT 'customer_id', count(*), count(*) - count(customer_id), count(DISTINCT customer_id),
       count(*) FILTER (customer_id < 1)
FROM silver_history
UNION ALL
SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
       count(*) FILTER (NOT isfinite(amount) OR amount <= 0)
FROM silver_history
UNION ALL
SELECT 'currency', count(*), count(*) - count(currency), count(DISTINCT currency),
       count(*) FILTER (currency NOT IN ('USD', 'EUR', 'TRY'))
FROM silver_history
UNION ALL
SELECT 'timestamp_ms', count(*), count(*) - count(timestamp_ms), count(DISTINCT timestamp_ms),
       count(*) FILTER (timestamp_ms < 946684800000)
FROM silver_history
UNION ALL
SELECT 'event_timestamp', count(*), count(*) - count(event_timestamp), count(DISTINCT event_timestamp),
       count(*) FILTER (event_timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00')
FROM silver_history
