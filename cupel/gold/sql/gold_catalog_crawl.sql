SELECT 'customer_spending_summary' AS table_name,
       unnest(['customer_id', 'total_spent', 'transaction_count', 'avg_transaction_value']) AS column_name,
       unnest([1, 2, 3, 4]) AS ordinal, unnest(['int', 'double', 'bigint', 'double']) AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(customer_id), count(total_spent), count(transaction_count),
                          count(avg_transaction_value)]) AS null_count
FROM {{gold_customer_spending}}
UNION ALL
SELECT 'currency_stats', unnest(['currency', 'total_volume', 'total_count']),
       unnest([1, 2, 3]), unnest(['string', 'double', 'bigint']), count(*),
       count(*) - unnest([count(currency), count(total_volume), count(total_count)])
FROM {{gold_currency_stats}}
