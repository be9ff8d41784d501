WITH converted AS (
    SELECT customer_id, CASE WHEN isfinite(amount) THEN amount END * CASE WHEN currency = 'USD' THEN 1 ELSE (
        SELECT usd_rate FROM exchange_rates AS rates
        WHERE rates.currency = silver.currency AND isfinite(usd_rate) AND usd_rate > 0
          AND rate_date <= (event_timestamp AT TIME ZONE 'UTC')::DATE
        ORDER BY rate_date DESC, rate_id DESC LIMIT 1) END AS usd
    FROM silver_history AS silver
)
SELECT customer_id, sum(usd) AS total_spent_usd, avg(usd) AS avg_value_usd, count(usd) AS converted_count,
       count(*) - count(usd) AS unconverted_count
FROM converted GROUP BY customer_id
