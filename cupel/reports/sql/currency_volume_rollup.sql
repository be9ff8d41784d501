WITH periods AS (
    SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date, unnest(['day', 'month', 'all']) AS grain,
           unnest([event_date, date_trunc('month', event_date)::DATE, NULL]) AS period_start
    FROM silver_history WHERE event_timestamp IS NOT NULL
)
SELECT currency, grain, period_start, sum(amount) AS total_volume, count(transaction_id) AS total_count,
       count(DISTINCT customer_id) AS customer_count
FROM periods
GROUP BY ALL
